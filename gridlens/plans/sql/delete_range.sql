-- Stored prices outside 2025-01-01 .. 2025-01-31 (null days kept).
SELECT id, geo_id, day, local_time, utc_offset, series, price, loaded_date, loaded_time
FROM prices WHERE day IS NULL OR day < DATE '2025-01-01' OR day > DATE '2025-01-31'
