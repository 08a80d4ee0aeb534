WITH g AS (
  SELECT geo_id, day,
         sum(CASE WHEN lower(source) <> 'generación total' THEN value_mwh::DECIMAL(38,12) END) AS gen,
         sum(CASE WHEN lower(source) IN ('eólica', 'hidráulica', 'solar térmica', 'solar fotovoltaica',
                                         'otras renovables', 'residuos renovables')
                  THEN value_mwh::DECIMAL(38,12) END) AS ren
  FROM generation WHERE day IS NOT NULL GROUP BY ALL
), d AS (
  SELECT geo_id, day, sum(value_mwh::DECIMAL(38,12)) AS dem FROM demand WHERE day IS NOT NULL GROUP BY ALL
), e AS (
  SELECT geo_id, day, sum(value::DECIMAL(38,12)) AS em FROM emissions WHERE day IS NOT NULL GROUP BY ALL
), x AS (
  SELECT geo_id, day, sum(CASE WHEN lower(flow) = 'saldo' THEN value_mwh::DECIMAL(38,12) END) AS bal
  FROM exchanges WHERE day IS NOT NULL GROUP BY ALL
), p AS (
  SELECT geo_id, day, avg(CASE WHEN lower(trim(series)) = 'pvpc' THEN price END) AS pvpc,
         avg(CASE WHEN lower(trim(series)) = 'spot' THEN price END) AS spot
  FROM prices WHERE day IS NOT NULL GROUP BY ALL
), k AS (
  SELECT geo_id, day FROM g UNION SELECT geo_id, day FROM d UNION SELECT geo_id, day FROM e
  UNION SELECT geo_id, day FROM x UNION SELECT geo_id, day FROM p
)
SELECT k.geo_id, k.day, gen::DOUBLE AS generation_mwh, ren::DOUBLE AS renewable_mwh,
       dem::DOUBLE AS demand_mwh, em::DOUBLE AS emissions_t, round(bal, 3)::DOUBLE AS balance_mwh,
       pvpc AS pvpc_avg, spot AS spot_avg,
       (SELECT 100 * coalesce(sum(r.ren), 0)::DOUBLE / nullif(sum(r.gen), 0)::DOUBLE FROM g r
        WHERE r.geo_id = k.geo_id AND r.day BETWEEN k.day - 29 AND k.day) AS pct_renewable_30d
FROM k LEFT JOIN g USING (geo_id, day) LEFT JOIN d USING (geo_id, day) LEFT JOIN e USING (geo_id, day)
LEFT JOIN x USING (geo_id, day) LEFT JOIN p USING (geo_id, day)
