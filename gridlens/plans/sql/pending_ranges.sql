-- Days still to fetch per table and area, from the day after its last day to 2026-03-31.
WITH l AS (
  SELECT 'generation' AS table_name, geo_id, max(day) AS last_day FROM generation GROUP BY geo_id
  UNION ALL SELECT 'demand', geo_id, max(day) FROM demand GROUP BY geo_id
  UNION ALL SELECT 'emissions', geo_id, max(day) FROM emissions GROUP BY geo_id
  UNION ALL SELECT 'prices', geo_id, max(day) FROM prices GROUP BY geo_id
  UNION ALL SELECT 'exchanges', geo_id, max(day) FROM exchanges GROUP BY geo_id
), g AS (
  SELECT t.table_name, a.geo_id
  FROM (SELECT DISTINCT geo_id FROM l) a,
       (VALUES ('generation'), ('demand'), ('emissions'), ('prices'), ('exchanges')) t(table_name)
), r AS (
  SELECT g.table_name, g.geo_id, l.last_day,
         COALESCE(CAST(l.last_day + INTERVAL 1 DAY AS DATE), DATE '2014-01-01') AS pending_start,
         DATE '2026-03-31' AS pending_end
  FROM g LEFT JOIN l USING (table_name, geo_id)
)
SELECT table_name, geo_id, last_day, pending_start, pending_end,
       CAST(date_diff('day', pending_start, pending_end) + 1 AS INTEGER) AS pending_days
FROM r WHERE pending_start <= pending_end
