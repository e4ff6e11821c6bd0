-- Share of each source per UTC fetch day.
WITH d AS (SELECT CAST((CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) AS DATE) AS day, source FROM landed_events),
c AS (SELECT day, source, count(*) AS articles FROM d WHERE source IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
SELECT day, source, articles, round_even(100.0 * articles / sum(articles) OVER (PARTITION BY day), 2) AS share FROM c
