WITH days AS (SELECT CAST(d AS DATE) AS date
              FROM generate_series(DATE '2022-12-26', DATE '2023-07-02', INTERVAL 1 DAY) t(d)),
per AS (SELECT date, count(edi_order_number) AS keyed FROM spot_impressions GROUP BY 1)
SELECT days.date, CASE WHEN per.keyed IS NULL THEN 'missing' ELSE 'unkeyed_only' END AS kind
FROM days LEFT JOIN per USING (date) WHERE per.keyed IS NULL OR per.keyed = 0
