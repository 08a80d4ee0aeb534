-- Emissions per MWh of counted generation per area-year (6 places).
WITH e AS (
  SELECT geo_id, CAST(year(day) AS INTEGER) AS year, SUM(round(value * 1000000)::HUGEINT) AS em
  FROM emissions WHERE day IS NOT NULL GROUP BY geo_id, year(day)
), g AS (
  SELECT geo_id, CAST(year(day) AS INTEGER) AS year, SUM(round(value_mwh * 1000000)::HUGEINT) AS gen
  FROM generation
  WHERE day IS NOT NULL AND source IS NOT NULL AND lower(source) <> 'generación total'
  GROUP BY geo_id, year(day)
)
SELECT geo_id, year,
       (sign(em) * ((abs(em) + 5000) // 10000))::DOUBLE / 100 AS emissions_t,
       (sign(gen) * ((abs(gen) + 5000) // 10000))::DOUBLE / 100 AS generation_mwh,
       CASE WHEN gen IS NULL OR gen = 0 OR em IS NULL THEN NULL
            ELSE (sign(em) * sign(gen) * ((2 * abs(em) * 1000000 + abs(gen)) // (2 * abs(gen))))::DOUBLE / 1000000 END
         AS t_per_mwh
FROM e FULL OUTER JOIN g USING (geo_id, year)
