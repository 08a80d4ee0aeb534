-- Natural keys held by more than one row, per table.
WITH k AS (
  SELECT 'generation' AS table_name, COUNT(*) AS n FROM generation GROUP BY geo_id, day, source
  UNION ALL SELECT 'demand', COUNT(*) FROM demand GROUP BY geo_id, day, series
  UNION ALL SELECT 'emissions', COUNT(*) FROM emissions GROUP BY geo_id, day, series
  UNION ALL SELECT 'prices', COUNT(*) FROM prices GROUP BY geo_id, day, local_time, utc_offset, series
  UNION ALL SELECT 'exchanges', COUNT(*) FROM exchanges GROUP BY geo_id, day, country, flow
), t AS (SELECT * FROM (VALUES ('generation'), ('demand'), ('emissions'), ('prices'), ('exchanges')) v(table_name))
SELECT t.table_name, COUNT(k.n) AS keys, COUNT(*) FILTER (WHERE k.n > 1) AS repeated_keys,
       COALESCE(SUM(k.n - 1), 0)::BIGINT AS surplus_rows
FROM t LEFT JOIN k USING (table_name) GROUP BY t.table_name
