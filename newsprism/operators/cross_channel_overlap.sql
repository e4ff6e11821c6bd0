-- URLs landed on both channels with rows and first fetch per channel.
WITH k AS (SELECT channel, url, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS f FROM landed_events WHERE url IS NOT NULL AND url <> '')
SELECT url, count(*) FILTER (WHERE channel = 'api') AS api_rows, count(*) FILTER (WHERE channel = 'rss') AS rss_rows,
       min(f) FILTER (WHERE channel = 'api') AS first_api_fetch, min(f) FILTER (WHERE channel = 'rss') AS first_rss_fetch
FROM k GROUP BY url HAVING api_rows > 0 AND rss_rows > 0
