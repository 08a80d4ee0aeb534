-- Mean, minimum and maximum price per area, year and month, half up to cents.
WITH m AS (
  SELECT geo_id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
         SUM(round(price * 1000000)::HUGEINT) AS s, COUNT(*) AS n, min(price) AS lo, max(price) AS hi
  FROM prices WHERE day IS NOT NULL AND price IS NOT NULL
  GROUP BY geo_id, year(day), month(day)
)
SELECT geo_id, year, month,
       (sign(s) * ((200 * abs(s) + n * 1000000) // (2 * n * 1000000)))::DOUBLE / 100 AS avg_price,
       (sign(round(lo * 1000000)::HUGEINT) * ((abs(round(lo * 1000000)::HUGEINT) + 5000) // 10000))::DOUBLE / 100 AS min_price,
       (sign(round(hi * 1000000)::HUGEINT) * ((abs(round(hi * 1000000)::HUGEINT) + 5000) // 10000))::DOUBLE / 100 AS max_price,
       n AS rows
FROM m
