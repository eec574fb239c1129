SELECT hour, CASE
    WHEN regexp_full_match(trim(hour), '[0-9]{1,2}(:00)?')
      THEN CASE WHEN CAST(regexp_extract(trim(hour), '^([0-9]{1,2})', 1) AS INTEGER) BETWEEN 0 AND 23
                THEN CAST(regexp_extract(trim(hour), '^([0-9]{1,2})', 1) AS INTEGER) END
    WHEN regexp_full_match(trim(hour), '[0-9]{2}:00:00')
      THEN CASE WHEN CAST(substr(trim(hour), 1, 2) AS INTEGER) BETWEEN 0 AND 23
                THEN CAST(substr(trim(hour), 1, 2) AS INTEGER) END
    WHEN regexp_full_match(trim(hour), '[0-9]{1,2}:00 [AaPp][Mm]')
      THEN CASE WHEN CAST(regexp_extract(trim(hour), '^([0-9]{1,2})', 1) AS INTEGER) BETWEEN 1 AND 12
                THEN CAST(regexp_extract(trim(hour), '^([0-9]{1,2})', 1) AS INTEGER) % 12
                     + CASE WHEN upper(right(trim(hour), 2)) = 'PM' THEN 12 ELSE 0 END END
  END AS hour_of_day, CAST(count(*) AS BIGINT) AS rows
FROM spot_impressions GROUP BY hour
