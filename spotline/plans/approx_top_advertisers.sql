WITH owners AS (
  SELECT date, file_name FROM (
    SELECT date, file_name,
           row_number() OVER (PARTITION BY date ORDER BY insertion_datetime DESC, file_name DESC) AS rn
    FROM (SELECT DISTINCT date, file_name, insertion_datetime FROM spot_impressions WHERE date IS NOT NULL))
  WHERE rn = 1),
cur AS (SELECT s.* FROM spot_impressions s JOIN owners o ON s.date = o.date AND s.file_name = o.file_name),
p AS (SELECT CAST(isoyear(date) AS BIGINT) AS iso_year, CAST(weekofyear(date) AS BIGINT) AS iso_week, advertiser,
             CAST(coalesce(sum(impressions), 0) AS BIGINT) AS est_impressions
      FROM cur WHERE advertiser IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY iso_year, iso_week ORDER BY est_impressions DESC, advertiser) AS rank
      FROM p)
SELECT iso_year, iso_week, CAST(rank AS BIGINT) AS rank, advertiser, est_impressions FROM r WHERE rank <= 10
