-- Coverage plus the rows written on 2026-03-31.
SELECT 'generation' AS table_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE loaded_date = DATE '2026-03-31') AS loaded_today,
       min(day) AS first_day, max(day) AS last_day FROM generation
UNION ALL SELECT 'demand', COUNT(*), COUNT(*) FILTER (WHERE loaded_date = DATE '2026-03-31'), min(day), max(day) FROM demand
UNION ALL SELECT 'emissions', COUNT(*), COUNT(*) FILTER (WHERE loaded_date = DATE '2026-03-31'), min(day), max(day) FROM emissions
UNION ALL SELECT 'prices', COUNT(*), COUNT(*) FILTER (WHERE loaded_date = DATE '2026-03-31'), min(day), max(day) FROM prices
UNION ALL SELECT 'exchanges', COUNT(*), COUNT(*) FILTER (WHERE loaded_date = DATE '2026-03-31'), min(day), max(day) FROM exchanges
