-- Per source: rows with both times, nearest-rank percentiles of fetch minus publication, future rows.
WITH l AS (
  SELECT source, (epoch_us(f) - epoch_us(p)) / 1e6 AS lag_s
  FROM (SELECT source, CASE WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(published_at, '(Z|[+-]\d{2}:\d{2})$') THEN published_at ELSE published_at || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS p, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS f FROM landed_events)
  WHERE source IS NOT NULL AND p IS NOT NULL AND f IS NOT NULL)
SELECT source, count(*) AS rows, quantile_disc(lag_s, 0.5) AS p50_s, quantile_disc(lag_s, 0.9) AS p90_s,
       quantile_disc(lag_s, 0.99) AS p99_s, count(*) FILTER (WHERE lag_s < 0) AS future_rows
FROM l GROUP BY source
