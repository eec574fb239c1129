SELECT network, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(impressions) FILTER (WHERE edi_order_number IS NOT NULL) AS BIGINT) AS impressions
FROM spot_impressions s
WHERE NOT EXISTS (SELECT 1 FROM network_map m WHERE m.spectrum_name = s.network AND m.objective_name IS NOT NULL)
GROUP BY 1
