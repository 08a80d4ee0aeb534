-- Headline generation figures per area from the rows of the annual breakdown:
-- current year 2026, base year 2014, recent consumption from 2022.
WITH ab AS (
{{annual_breakdown}}
)
SELECT geo_id,
       avg(total_generation) FILTER (WHERE year < 2026) / 1000000 AS mean_generation_mm,
       avg(pct_consumption) FILTER (WHERE year BETWEEN 2022 AND 2026) AS mean_pct_consumption,
       max(pct_renewable) FILTER (WHERE year = 2014) AS pct_renewable_base,
       max(top_source) FILTER (WHERE year = 2014) AS top_source_base,
       max(pct_renewable) FILTER (WHERE year = 2026) AS pct_renewable_current,
       max(top_source) FILTER (WHERE year = 2026) AS top_source_current,
       max(pct_renewable_consumption) FILTER (WHERE year = 2026) AS pct_renewable_consumption_current
FROM ab
GROUP BY geo_id
