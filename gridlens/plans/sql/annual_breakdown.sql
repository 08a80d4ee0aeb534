-- The annual breakdown: generation summary, demand and top partners per area-year.
WITH t AS (
  SELECT geo_id, CAST(year(day) AS INTEGER) AS year, source,
         SUM(round(value_mwh * 1000000)::HUGEINT) AS s,
         lower(source) IN ('eólica', 'hidráulica', 'solar térmica', 'solar fotovoltaica',
                           'otras renovables', 'residuos renovables') AS renewable
  FROM generation
  WHERE day IS NOT NULL AND source IS NOT NULL AND lower(source) <> 'generación total'
  GROUP BY geo_id, year(day), source
), y AS (
  SELECT geo_id, year,
         COALESCE(SUM(CASE WHEN renewable THEN s END), 0) AS ren, SUM(s) AS tot,
         arg_min(source, (-s, source)) FILTER (WHERE s IS NOT NULL) AS top_source,
         max(s) AS top_s,
         arg_min(source, (-s, source)) FILTER (WHERE s IS NOT NULL AND renewable) AS top_renewable,
         max(s) FILTER (WHERE renewable) AS top_ren_s
  FROM t GROUP BY geo_id, year
), d AS (
  SELECT geo_id, CAST(year(day) AS INTEGER) AS year, SUM(round(value_mwh * 1000000)::HUGEINT) AS dem
  FROM demand WHERE day IS NOT NULL GROUP BY geo_id, year(day)
), f AS (
  SELECT geo_id, CAST(year(day) AS INTEGER) AS year, country,
         COALESCE(SUM(CASE WHEN lower(flow) = 'exportación' THEN round(value_mwh * 1000000)::HUGEINT END), 0) AS ex,
         COALESCE(SUM(CASE WHEN lower(flow) = 'importación' THEN round(value_mwh * 1000000)::HUGEINT END), 0) AS im
  FROM exchanges WHERE day IS NOT NULL GROUP BY geo_id, year(day), country
), p AS (
  SELECT geo_id, year,
         arg_min(country, (ex, country)) AS top_exporter,
         arg_min(country, (-im, country)) AS top_importer
  FROM f GROUP BY geo_id, year
)
SELECT y.geo_id, CAST(row_number() OVER (PARTITION BY y.geo_id ORDER BY y.year) AS INTEGER) AS id, y.year,
       (sign(ren) * ((abs(ren) + 5000) // 10000))::DOUBLE / 100 AS renewable_generation,
       (sign(tot) * ((abs(tot) + 5000) // 10000))::DOUBLE / 100 AS total_generation,
       CASE WHEN tot IS NULL OR tot = 0 THEN NULL
            ELSE (sign(ren) * sign(tot) * ((2 * abs(ren) * 10000 + abs(tot)) // (2 * abs(tot))))::DOUBLE / 100 END AS pct_renewable,
       (sign(dem) * ((abs(dem) + 5000) // 10000))::DOUBLE / 100 AS total_consumption,
       CASE WHEN dem IS NULL OR dem = 0 THEN NULL
            ELSE (sign(ren) * sign(dem) * ((2 * abs(ren) * 10000 + abs(dem)) // (2 * abs(dem))))::DOUBLE / 100 END AS pct_renewable_consumption,
       CASE WHEN tot IS NULL OR tot = 0 OR dem IS NULL THEN NULL
            ELSE (sign(dem) * sign(tot) * ((2 * abs(dem) * 10000 + abs(tot)) // (2 * abs(tot))))::DOUBLE / 100 END AS pct_consumption,
       top_source, (sign(top_s) * ((abs(top_s) + 5000) // 10000))::DOUBLE / 100 AS top_source_mwh,
       top_renewable, (sign(top_ren_s) * ((abs(top_ren_s) + 5000) // 10000))::DOUBLE / 100 AS top_renewable_mwh,
       top_exporter, top_importer
FROM y LEFT JOIN d USING (geo_id, year) LEFT JOIN p USING (geo_id, year)
