-- Rows, distinct URLs and first-seen URLs per channel and fetch day.
WITH d AS (SELECT channel, url, CAST((CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) AS DATE) AS day FROM landed_events),
dd AS (SELECT * FROM d WHERE day IS NOT NULL),
firsts AS (SELECT channel, url, min(day) AS first_day FROM dd WHERE url IS NOT NULL AND url <> '' GROUP BY ALL)
SELECT channel, day, count(*) AS rows,
       count(DISTINCT url) FILTER (WHERE url IS NOT NULL AND url <> '') AS distinct_urls,
       (SELECT count(*) FROM firsts f WHERE f.channel = dd.channel AND f.first_day = dd.day) AS new_urls
FROM dd GROUP BY channel, day
