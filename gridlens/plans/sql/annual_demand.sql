-- Total demand per area and year, whatever the series label.
WITH d AS (
  SELECT geo_id, CAST(year(day) AS INTEGER) AS year,
         SUM(round(value_mwh * 1000000)::HUGEINT) AS s
  FROM demand WHERE day IS NOT NULL
  GROUP BY geo_id, year(day)
)
SELECT geo_id, year, (sign(s) * ((abs(s) + 5000) // 10000))::DOUBLE / 100 AS total_consumption
FROM d
