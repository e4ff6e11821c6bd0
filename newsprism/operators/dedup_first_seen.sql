-- First arrival of every URL per channel; title and source from a first-arriving row.
WITH k AS (
  SELECT channel, coalesce(url, '') AS url, title, source,
         CASE WHEN regexp_full_match(consumer_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(consumer_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN consumer_timestamp ELSE consumer_timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS i_at
  FROM landed_events),
g AS (
  SELECT channel, url, min(i_at) AS first_ingested_at, count(*) AS times_seen,
         arg_min({'title': title, 'source': source},
                 {'missing': i_at IS NULL, 'at': i_at, 'tn': title IS NULL, 't': title, 'sn': source IS NULL, 's': source}) AS f
  FROM k WHERE channel <> 'rss' OR url <> '' GROUP BY channel, url)
SELECT channel, url, first_ingested_at, times_seen, f.title AS title, f.source AS source FROM g
