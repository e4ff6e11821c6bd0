-- Rows per channel per five-minute consume window.
WITH a AS (SELECT channel, CASE WHEN regexp_full_match(consumer_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(consumer_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN consumer_timestamp ELSE consumer_timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS t FROM landed_events)
SELECT time_bucket(INTERVAL 5 MINUTE, t) AS window_start, time_bucket(INTERVAL 5 MINUTE, t) + INTERVAL 5 MINUTE AS window_end,
       channel, count(*) AS rows
FROM a WHERE t IS NOT NULL GROUP BY ALL
