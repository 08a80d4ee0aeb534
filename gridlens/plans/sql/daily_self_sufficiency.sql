-- Demand as a percentage of counted generation per area and day.
WITH g AS (
  SELECT geo_id, day, SUM(round(value_mwh * 1000000)::HUGEINT) AS gen
  FROM generation
  WHERE day IS NOT NULL AND source IS NOT NULL AND lower(source) <> 'generación total'
  GROUP BY geo_id, day
), d AS (
  SELECT geo_id, day, SUM(round(value_mwh * 1000000)::HUGEINT) AS dem
  FROM demand WHERE day IS NOT NULL GROUP BY geo_id, day
)
SELECT geo_id, day,
       (sign(gen) * ((abs(gen) + 5000) // 10000))::DOUBLE / 100 AS generation_mwh,
       (sign(dem) * ((abs(dem) + 5000) // 10000))::DOUBLE / 100 AS demand_mwh,
       CASE WHEN gen IS NULL OR gen = 0 OR dem IS NULL THEN NULL
            ELSE (sign(dem) * sign(gen) * ((2 * abs(dem) * 10000 + abs(gen)) // (2 * abs(gen))))::DOUBLE / 100 END
         AS pct_consumption
FROM g FULL OUTER JOIN d USING (geo_id, day)
