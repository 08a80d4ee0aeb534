-- Missing days of each table and area between its first and last day.
WITH p AS (
  SELECT DISTINCT 'generation' AS table_name, geo_id, day FROM generation WHERE day IS NOT NULL
  UNION ALL SELECT DISTINCT 'demand', geo_id, day FROM demand WHERE day IS NOT NULL
  UNION ALL SELECT DISTINCT 'emissions', geo_id, day FROM emissions WHERE day IS NOT NULL
  UNION ALL SELECT DISTINCT 'prices', geo_id, day FROM prices WHERE day IS NOT NULL
  UNION ALL SELECT DISTINCT 'exchanges', geo_id, day FROM exchanges WHERE day IS NOT NULL
), s AS (
  SELECT table_name, geo_id, min(day) AS lo, max(day) AS hi FROM p GROUP BY ALL
), d AS (
  SELECT table_name, geo_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM s
)
SELECT table_name, geo_id, day FROM d
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.table_name = d.table_name AND p.geo_id = d.geo_id AND p.day = d.day)
