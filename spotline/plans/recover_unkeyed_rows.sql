WITH known AS (
  SELECT insertion_order, count(DISTINCT id) AS candidates, min(id) AS only_id
  FROM (SELECT insertion_order, CASE edi_order_number WHEN 10477531 THEN 10542873 ELSE edi_order_number END AS id
        FROM (SELECT insertion_order, edi_order_number FROM spot_impressions
              UNION ALL SELECT insertion_order, edi_order_number FROM order_line_impressions))
  WHERE id IS NOT NULL GROUP BY insertion_order)
SELECT s.* REPLACE (CASE WHEN k.candidates = 1 THEN k.only_id END AS edi_order_number), coalesce(k.candidates, 0) AS candidates
FROM spot_impressions s LEFT JOIN known k ON s.insertion_order = k.insertion_order
WHERE s.edi_order_number IS NULL
