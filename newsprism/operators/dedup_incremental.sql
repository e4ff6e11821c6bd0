-- URLs of the increment since 2026-04-15 unseen in the history of the channel.
WITH k AS (SELECT channel, coalesce(url, '') AS url, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS f FROM landed_events),
kk AS (SELECT * FROM k WHERE channel <> 'rss' OR url <> ''),
hist AS (SELECT DISTINCT channel, url FROM kk WHERE f < TIMESTAMP '2026-04-15 00:00:00'),
inc AS (SELECT channel, url, min(f) AS first_fetched_at, count(*) AS times_seen FROM kk WHERE f >= TIMESTAMP '2026-04-15 00:00:00' GROUP BY ALL)
SELECT inc.* FROM inc ANTI JOIN hist USING (channel, url)
