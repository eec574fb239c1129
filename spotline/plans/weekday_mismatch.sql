SELECT file_name, date, day_of_week, CAST(count(*) AS BIGINT) AS rows
FROM spot_impressions
WHERE date IS NOT NULL AND day_of_week IS NOT NULL
  AND lower(trim(day_of_week)) NOT IN (lower(dayname(date)), lower(substr(dayname(date), 1, 3)))
GROUP BY 1, 2, 3
