-- Rows consumed more than an hour after their fetch, with the delay in seconds.
WITH d AS (SELECT channel, url, title, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS fetched_at, CASE WHEN regexp_full_match(consumer_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(consumer_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN consumer_timestamp ELSE consumer_timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ingested_at FROM landed_events)
SELECT channel, url, title, fetched_at, ingested_at, (epoch_us(ingested_at) - epoch_us(fetched_at)) / 1e6 AS delay_s
FROM d WHERE fetched_at IS NOT NULL AND ingested_at IS NOT NULL AND (epoch_us(ingested_at) - epoch_us(fetched_at)) / 1e6 > 3600
