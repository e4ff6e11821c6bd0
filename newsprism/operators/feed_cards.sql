-- Display card of every landed row.
SELECT channel,
       CASE WHEN coalesce(nullif(title, ''), NULL) IS NULL THEN 'No title' ELSE title END AS title,
       CASE WHEN source IS NULL OR source = '' THEN 'Unknown' ELSE source END AS source,
       substr(coalesce(nullif(summary, ''), nullif(description, ''), 'No summary'), 1, 200) || '...' AS snippet,
       CASE WHEN url IS NULL OR url = '' THEN '#' ELSE url END AS url,
       coalesce(nullif(published_at, ''), nullif(timestamp, ''), '') AS shown_time,
       CASE WHEN coalesce(nullif(published_at, ''), nullif(timestamp, ''), '') = '' THEN 'N/A'
            ELSE strftime((CASE WHEN regexp_full_match(coalesce(nullif(published_at, ''), nullif(timestamp, ''), ''), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(coalesce(nullif(published_at, ''), nullif(timestamp, ''), ''), '(Z|[+-]\d{2}:\d{2})$') THEN coalesce(nullif(published_at, ''), nullif(timestamp, ''), '') ELSE coalesce(nullif(published_at, ''), nullif(timestamp, ''), '') || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) + INTERVAL 7 HOUR, '%H.%M.%S') END AS time_label
FROM landed_events
