WITH cells(table_name, column_name, kind) AS (
  VALUES
    ('generation', 'day', 'date'),
    ('generation', 'source', 'text'),
    ('generation', 'value_mwh', 'number'),
    ('generation', 'share', 'number'),
    ('demand', 'day', 'date'),
    ('demand', 'series', 'text'),
    ('demand', 'value_mwh', 'number'),
    ('emissions', 'day', 'date'),
    ('emissions', 'series', 'text'),
    ('emissions', 'value', 'number'),
    ('prices', 'day', 'date'),
    ('prices', 'local_time', 'text'),
    ('prices', 'utc_offset', 'text'),
    ('prices', 'series', 'text'),
    ('prices', 'price', 'number'),
    ('exchanges', 'day', 'date'),
    ('exchanges', 'country', 'text'),
    ('exchanges', 'flow', 'text'),
    ('exchanges', 'value_mwh', 'number')
), existed AS (
  SELECT 'generation' AS table_name, id AS row_id FROM generation WHERE loaded_date <= DATE '2026-03-15'
  UNION ALL SELECT 'demand' AS table_name, id AS row_id FROM demand WHERE loaded_date <= DATE '2026-03-15'
  UNION ALL SELECT 'emissions' AS table_name, id AS row_id FROM emissions WHERE loaded_date <= DATE '2026-03-15'
  UNION ALL SELECT 'prices' AS table_name, id AS row_id FROM prices WHERE loaded_date <= DATE '2026-03-15'
  UNION ALL SELECT 'exchanges' AS table_name, id AS row_id FROM exchanges WHERE loaded_date <= DATE '2026-03-15'
), undone AS (
  SELECT a.*, kind,
         row_number() OVER (PARTITION BY table_name, row_id, column_name
                            ORDER BY a.loaded_date, a.loaded_time, audit_id) AS nth,
         count(*) OVER (PARTITION BY table_name, row_id, column_name) AS undone_changes
  FROM audit_log a JOIN cells USING (table_name, column_name) JOIN existed USING (table_name, row_id)
  WHERE a.loaded_date > DATE '2026-03-15'
)
SELECT table_name, row_id, column_name, old_value AS restored_value, undone_changes,
       CASE WHEN old_value IS NULL OR kind = 'text' THEN 'restored'
            WHEN kind = 'date' AND regexp_full_match(old_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND try_cast(old_value AS DATE) IS NOT NULL THEN 'restored'
            WHEN kind = 'number' AND regexp_full_match(
                 old_value, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'restored'
            ELSE 'unreadable' END AS status
FROM undone WHERE nth = 1
