-- Audit rows per table, column and month, with changes to rows that no longer exist.
WITH ids AS (
  SELECT 'generation' AS table_name, id FROM generation
  UNION ALL SELECT 'demand', id FROM demand
  UNION ALL SELECT 'emissions', id FROM emissions
  UNION ALL SELECT 'prices', id FROM prices
  UNION ALL SELECT 'exchanges', id FROM exchanges
)
SELECT a.table_name, a.column_name, CAST(date_trunc('month', a.loaded_date) AS DATE) AS month,
       COUNT(*) AS changes, COUNT(DISTINCT a.row_id) AS changed_rows,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.table_name = a.table_name AND ids.id = a.row_id))
         AS orphan_changes,
       COUNT(*) FILTER (WHERE a.old_value IS NOT NULL AND a.new_value IS NULL) AS to_null,
       COUNT(*) FILTER (WHERE a.old_value IS NULL AND a.new_value IS NOT NULL) AS from_null
FROM audit_log a
GROUP BY ALL
