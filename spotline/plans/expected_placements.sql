WITH dates AS (SELECT DISTINCT date FROM spot_impressions WHERE date IS NOT NULL),
bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM dates),
expected AS (
  SELECT p.* FROM placement_dim p, bounds b
  WHERE p.product_name = 'Spectrum MVPD'
    AND ((p.line_item_start_date <= b.lo AND p.line_item_end_date >= CAST(b.hi AS TIMESTAMP))
         OR CAST(p.line_item_start_date AS DATE) IN (SELECT date FROM dates)
         OR CAST(p.line_item_end_date AS DATE) IN (SELECT date FROM dates)))
SELECT line_item_id, line_item_start_date, line_item_end_date, product_name FROM expected
