-- Summed emissions per area, year and series.
WITH e AS (
  SELECT geo_id, CAST(year(day) AS INTEGER) AS year, series,
         SUM(round(value * 1000000)::HUGEINT) AS s
  FROM emissions WHERE day IS NOT NULL
  GROUP BY geo_id, year(day), series
)
SELECT geo_id, year, series, (sign(s) * ((abs(s) + 5000) // 10000))::DOUBLE / 100 AS value
FROM e
