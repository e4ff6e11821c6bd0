-- Gaps between successive fetches of a provider, longer than two polls, in the last day.
WITH e AS (SELECT DISTINCT channel, coalesce(api_source, rss_source) AS provider, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS fetched FROM landed_events),
m AS (SELECT max(fetched) AS m FROM e),
g AS (SELECT channel, provider, fetched AS gap_start, lead(fetched) OVER (PARTITION BY channel, provider ORDER BY fetched) AS following FROM e WHERE fetched IS NOT NULL)
SELECT channel, provider, gap_start, coalesce(following, m) AS gap_end,
       (epoch_us(coalesce(following, m)) - epoch_us(gap_start)) / 1e6 AS gap_s, following IS NULL AS ongoing
FROM g, m
WHERE (epoch_us(coalesce(following, m)) - epoch_us(gap_start)) / 1e6 > CASE WHEN channel = 'api' THEN 1200 ELSE 600 END
  AND coalesce(following, m) > m - INTERVAL 24 HOURS
