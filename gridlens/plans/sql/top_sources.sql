-- The three largest sources of each area and year.
WITH t AS (
  SELECT geo_id, CAST(year(day) AS INTEGER) AS year, source,
         SUM(round(value_mwh * 1000000)::HUGEINT) AS s
  FROM generation
  WHERE day IS NOT NULL AND source IS NOT NULL AND lower(source) <> 'generación total'
  GROUP BY geo_id, year(day), source
), r AS (
  SELECT *, row_number() OVER (PARTITION BY geo_id, year ORDER BY s DESC NULLS LAST, source) AS rk
  FROM t
)
SELECT geo_id, year, CAST(rk AS INTEGER) AS rank, source,
       (sign(s) * ((abs(s) + 5000) // 10000))::DOUBLE / 100 AS value_mwh
FROM r WHERE rk <= 3
