SELECT edi_order_number AS line_item_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(impressions) AS BIGINT) AS impressions, min(date) AS first_date, max(date) AS last_date
FROM spot_impressions
WHERE edi_order_number IS NOT NULL
  AND CAST(edi_order_number AS VARCHAR) NOT IN (SELECT line_item_id FROM placement_dim)
GROUP BY 1
