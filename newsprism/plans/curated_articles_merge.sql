-- One row per channel and URL over all fetch days, title and source from an earliest fetch.
WITH k AS (SELECT channel, coalesce(url, '') AS url, title, source, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS f FROM landed_events),
g AS (SELECT channel, url, min(f) AS first_fetched_at, max(f) AS last_fetched_at, count(*) AS times_seen,
             arg_min({'title': title, 'source': source}, {'f': f, 'tn': title IS NULL, 't': title, 'sn': source IS NULL, 's': source}) AS e
      FROM k WHERE f IS NOT NULL AND (channel <> 'rss' OR url <> '') GROUP BY channel, url)
SELECT channel, url, first_fetched_at, last_fetched_at, times_seen, e.title AS title, e.source AS source FROM g
