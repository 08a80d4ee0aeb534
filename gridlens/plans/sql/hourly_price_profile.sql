-- Mean, minimum and maximum price per area, year, series and local hour.
WITH h AS (
  SELECT geo_id, CAST(year(day) AS INTEGER) AS year, series, CAST(substr(local_time, 1, 2) AS INTEGER) AS hour,
         SUM(round(price * 1000000)::HUGEINT) AS s, COUNT(*) AS n, min(price) AS lo, max(price) AS hi
  FROM prices WHERE day IS NOT NULL AND price IS NOT NULL AND local_time IS NOT NULL
  GROUP BY ALL
)
SELECT geo_id, year, series, hour,
       (sign(s) * ((200 * abs(s) + n * 1000000) // (2 * n * 1000000)))::DOUBLE / 100 AS avg_price,
       lo AS min_price, hi AS max_price, n AS rows
FROM h
