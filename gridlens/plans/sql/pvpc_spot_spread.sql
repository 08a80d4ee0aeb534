-- Daily tariff mean against spot mean per area, on days with both.
WITH d AS (
  SELECT geo_id, day,
         SUM(round(price * 1000000)::HUGEINT) FILTER (WHERE lower(trim(series)) = 'pvpc') AS ts,
         COUNT(*) FILTER (WHERE lower(trim(series)) = 'pvpc') AS tn,
         SUM(round(price * 1000000)::HUGEINT) FILTER (WHERE lower(trim(series)) = 'spot') AS ms,
         COUNT(*) FILTER (WHERE lower(trim(series)) = 'spot') AS mn
  FROM prices WHERE day IS NOT NULL AND price IS NOT NULL
  GROUP BY geo_id, day
)
SELECT geo_id, day,
       (sign(ts) * ((200 * abs(ts) + tn * 1000000) // (2 * tn * 1000000)))::DOUBLE / 100 AS pvpc_avg,
       (sign(ms) * ((200 * abs(ms) + mn * 1000000) // (2 * mn * 1000000)))::DOUBLE / 100 AS spot_avg,
       (sign(ts * mn - ms * tn) * ((200 * abs(ts * mn - ms * tn) + tn * mn * 1000000) // (2 * tn * mn * 1000000)))::DOUBLE / 100 AS spread
FROM d WHERE tn > 0 AND mn > 0
