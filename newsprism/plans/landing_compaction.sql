-- Landed rows typed for the columnar table, with the UTC fetch date.
SELECT channel, coalesce(api_source, rss_source) AS provider, title, coalesce(summary, description) AS summary, url, image, source,
       published_at AS published_raw, CASE WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(published_at, '(Z|[+-]\d{2}:\d{2})$') THEN published_at ELSE published_at || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS published_at, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS fetched_at,
       CASE WHEN regexp_full_match(consumer_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(consumer_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN consumer_timestamp ELSE consumer_timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ingested_at, CAST((CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) AS DATE) AS fetch_date
FROM landed_events
