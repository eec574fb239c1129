SELECT file_name, max(insertion_datetime) AS insertion_datetime, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(edi_order_number) AS BIGINT) AS keyed_rows,
       CAST(count(*) FILTER (WHERE edi_order_number IS NULL) AS BIGINT) AS unkeyed_rows,
       CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS null_date_rows,
       CAST(sum(impressions) AS BIGINT) AS impressions, min(date) AS min_date, max(date) AS max_date,
       CAST(count(DISTINCT date) AS BIGINT) AS n_dates
FROM spot_impressions GROUP BY file_name
