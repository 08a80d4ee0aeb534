-- Mean price per calendar month over all years, per area and series.
WITH h AS (
  SELECT geo_id, series, CAST(month(day) AS INTEGER) AS month,
         SUM(round(price * 1000000)::HUGEINT) AS s, COUNT(*) AS n, COUNT(DISTINCT year(day)) AS years
  FROM prices WHERE day IS NOT NULL AND price IS NOT NULL
  GROUP BY ALL
)
SELECT geo_id, series, month,
       (sign(s) * ((200 * abs(s) + n * 1000000) // (2 * n * 1000000)))::DOUBLE / 100 AS avg_price,
       CAST(years AS INTEGER) AS years, n AS rows
FROM h
