-- Annual output per area and source: exact sums in integer micro-units,
-- rounded half up to cents; ranks on unrounded sums, ties by source.
WITH t AS (
  SELECT geo_id, CAST(year(day) AS INTEGER) AS year, source,
         SUM(round(value_mwh * 1000000)::HUGEINT) AS s,
         lower(source) IN ('eólica', 'hidráulica', 'solar térmica', 'solar fotovoltaica',
                           'otras renovables', 'residuos renovables') AS renewable
  FROM generation
  WHERE day IS NOT NULL AND source IS NOT NULL AND lower(source) <> 'generación total'
  GROUP BY geo_id, year(day), source
)
SELECT geo_id, year, source,
       (sign(s) * ((abs(s) + 5000) // 10000))::DOUBLE / 100 AS value_mwh,
       renewable,
       CAST(row_number() OVER (PARTITION BY geo_id, year ORDER BY s DESC NULLS LAST, source) AS INTEGER) AS rank_total,
       CAST(CASE WHEN renewable THEN row_number() OVER (PARTITION BY geo_id, year, renewable
                                                        ORDER BY s DESC NULLS LAST, source)
                 ELSE 0 END AS INTEGER) AS rank_renewable
FROM t
