-- Row count and day span of each stored table.
SELECT 'generation' AS table_name, COUNT(*) AS row_count, min(day) AS first_day, max(day) AS last_day FROM generation
UNION ALL SELECT 'demand', COUNT(*), min(day), max(day) FROM demand
UNION ALL SELECT 'emissions', COUNT(*), min(day), max(day) FROM emissions
UNION ALL SELECT 'prices', COUNT(*), min(day), max(day) FROM prices
UNION ALL SELECT 'exchanges', COUNT(*), min(day), max(day) FROM exchanges
