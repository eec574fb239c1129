WITH RECURSIVE orders AS (
  SELECT DISTINCT insertion_order, edi_order_number AS id FROM spot_impressions
  WHERE insertion_order IS NOT NULL AND edi_order_number IS NOT NULL),
pairs AS (
  SELECT a.id AS old_id, min(b.id) AS new_id FROM orders a JOIN orders b ON a.insertion_order = b.insertion_order AND b.id > a.id
  WHERE a.id <> 10477531 GROUP BY a.id
  UNION ALL SELECT 10477531, 10542873),
steps AS (
  SELECT old_id, new_id FROM pairs
  UNION SELECT s.old_id, p.new_id FROM steps s JOIN pairs p ON s.new_id = p.old_id),
final AS (SELECT old_id, new_id FROM steps WHERE new_id NOT IN (SELECT old_id FROM pairs))
SELECT s.* REPLACE (coalesce(f.new_id, s.edi_order_number) AS edi_order_number)
FROM spot_impressions s LEFT JOIN final f ON s.edi_order_number = f.old_id
