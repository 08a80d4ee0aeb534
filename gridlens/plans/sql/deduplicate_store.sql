SELECT * FROM (
  SELECT 'generation' AS table_name, id AS row_id, first_value(id) OVER w AS kept_id,
         value_mwh AS old_value, first_value(value_mwh) OVER w AS kept_value
  FROM generation WHERE day IS NOT NULL AND source IS NOT NULL
  WINDOW w AS (PARTITION BY geo_id, day, source ORDER BY loaded_date DESC, loaded_time DESC, id DESC)
  UNION ALL
  SELECT 'demand' AS table_name, id AS row_id, first_value(id) OVER w AS kept_id,
         value_mwh AS old_value, first_value(value_mwh) OVER w AS kept_value
  FROM demand WHERE day IS NOT NULL AND series IS NOT NULL
  WINDOW w AS (PARTITION BY geo_id, day, series ORDER BY loaded_date DESC, loaded_time DESC, id DESC)
  UNION ALL
  SELECT 'emissions' AS table_name, id AS row_id, first_value(id) OVER w AS kept_id,
         value AS old_value, first_value(value) OVER w AS kept_value
  FROM emissions WHERE day IS NOT NULL AND series IS NOT NULL
  WINDOW w AS (PARTITION BY geo_id, day, series ORDER BY loaded_date DESC, loaded_time DESC, id DESC)
  UNION ALL
  SELECT 'prices' AS table_name, id AS row_id, first_value(id) OVER w AS kept_id,
         price AS old_value, first_value(price) OVER w AS kept_value
  FROM prices WHERE day IS NOT NULL AND local_time IS NOT NULL AND utc_offset IS NOT NULL AND series IS NOT NULL
  WINDOW w AS (PARTITION BY geo_id, day, local_time, utc_offset, series ORDER BY loaded_date DESC, loaded_time DESC, id DESC)
  UNION ALL
  SELECT 'exchanges' AS table_name, id AS row_id, first_value(id) OVER w AS kept_id,
         value_mwh AS old_value, first_value(value_mwh) OVER w AS kept_value
  FROM exchanges WHERE day IS NOT NULL AND country IS NOT NULL AND flow IS NOT NULL
  WINDOW w AS (PARTITION BY geo_id, day, country, flow ORDER BY loaded_date DESC, loaded_time DESC, id DESC)
) WHERE row_id <> kept_id
