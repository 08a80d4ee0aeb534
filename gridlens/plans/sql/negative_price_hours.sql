-- Number and share of negative prices per area, year and series.
WITH h AS (
  SELECT geo_id, CAST(year(day) AS INTEGER) AS year, series, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE price < 0) AS neg, min(price) AS lo
  FROM prices WHERE day IS NOT NULL AND price IS NOT NULL
  GROUP BY ALL
)
SELECT geo_id, year, series, n AS rows, neg AS negative_rows,
       ((2 * neg * 10000 + n) // (2 * n))::DOUBLE / 100 AS pct_negative, lo AS min_price
FROM h
