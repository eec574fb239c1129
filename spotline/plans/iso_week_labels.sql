SELECT DISTINCT date, CAST(year(date) AS BIGINT) AS week_year, CAST(weekofyear(date) AS BIGINT) AS week_no,
       CAST(isoyear(date) AS BIGINT) AS iso_year
FROM spot_impressions WHERE date IS NOT NULL
