-- Areas ranked within each year by renewable share.
WITH y AS (
  SELECT geo_id, CAST(year(day) AS INTEGER) AS year,
         COALESCE(SUM(CASE WHEN lower(source) IN ('eólica', 'hidráulica', 'solar térmica', 'solar fotovoltaica',
                                                  'otras renovables', 'residuos renovables')
                           THEN round(value_mwh * 1000000)::HUGEINT END), 0) AS ren,
         SUM(round(value_mwh * 1000000)::HUGEINT) AS tot
  FROM generation
  WHERE day IS NOT NULL AND source IS NOT NULL AND lower(source) <> 'generación total'
  GROUP BY geo_id, year(day)
)
SELECT year,
       CAST(row_number() OVER (PARTITION BY year ORDER BY
            CASE WHEN tot IS NULL OR tot = 0 THEN NULL ELSE ren::DOUBLE / tot::DOUBLE END DESC NULLS LAST,
            geo_id) AS INTEGER) AS rank,
       geo_id,
       CASE WHEN tot IS NULL OR tot = 0 THEN NULL
            ELSE (sign(ren) * sign(tot) * ((2 * abs(ren) * 10000 + abs(tot)) // (2 * abs(tot))))::DOUBLE / 100 END
         AS pct_renewable
FROM y
