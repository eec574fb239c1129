SELECT spectrum_name, list_sort(list(DISTINCT objective_name)) AS objective_names
FROM network_map WHERE objective_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT objective_name) >= 2
