-- Price natural keys stored more than once, with the latest loaded row.
SELECT geo_id, day, local_time, utc_offset, series, COUNT(*) AS rows, min(id) AS min_id, max(id) AS max_id,
       COUNT(DISTINCT price) AS distinct_prices,
       arg_max(id, (loaded_date, loaded_time, id)) AS latest_id,
       arg_max_null(price, (loaded_date, loaded_time, id)) AS latest_price
FROM prices
GROUP BY geo_id, day, local_time, utc_offset, series
HAVING COUNT(*) >= 2
