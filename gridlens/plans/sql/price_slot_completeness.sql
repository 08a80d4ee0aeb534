-- Expected against present price slots per area, day and series.
WITH s AS (
  SELECT geo_id, day, series, local_time, utc_offset, COUNT(*) AS n
  FROM prices WHERE day IS NOT NULL AND local_time IS NOT NULL AND series IS NOT NULL
  GROUP BY ALL
), g AS (
  SELECT geo_id, day, series, COUNT(*) AS slots, SUM(n - 1)::BIGINT AS extra_rows,
         bool_or(substr(local_time, 4, 2) <> '00') AS sub_hourly
  FROM s GROUP BY geo_id, day, series
), h AS (
  SELECT *,
         CASE WHEN dayofweek(day) = 0 AND month(day + INTERVAL 7 DAY) <> month(day) AND month(day) = 3 THEN 23
              WHEN dayofweek(day) = 0 AND month(day + INTERVAL 7 DAY) <> month(day) AND month(day) = 10 THEN 25
              ELSE 24 END AS hours_in_day,
         CASE WHEN sub_hourly THEN 4 ELSE 1 END AS per_hour
  FROM g
)
SELECT geo_id, day, series, CAST(hours_in_day AS INTEGER) AS hours_in_day, CAST(per_hour AS INTEGER) AS per_hour,
       slots, CAST(hours_in_day * per_hour AS BIGINT) AS expected_slots,
       slots = hours_in_day * per_hour AS complete, extra_rows
FROM h
