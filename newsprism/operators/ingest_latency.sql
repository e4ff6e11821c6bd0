-- Fetch-to-consume delay per channel: extremes, nearest-rank percentiles, late rows.
WITH d AS (
  SELECT channel, (epoch_us(i) - epoch_us(f)) / 1e6 AS delay
  FROM (SELECT channel, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS f, CASE WHEN regexp_full_match(consumer_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(consumer_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN consumer_timestamp ELSE consumer_timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS i FROM landed_events)
  WHERE f IS NOT NULL AND i IS NOT NULL)
SELECT channel, count(*) AS rows, min(delay) AS min_s,
       quantile_disc(delay, 0.5) AS p50_s, quantile_disc(delay, 0.9) AS p90_s, quantile_disc(delay, 0.99) AS p99_s,
       max(delay) AS max_s, count(*) FILTER (WHERE delay > 3600) AS late_rows, count(*) FILTER (WHERE delay < 0) AS negative_rows
FROM d GROUP BY channel
