-- Missing, unparseable and after-fetch publication times per channel and source.
WITH p AS (SELECT channel, source, published_at, CASE WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(published_at, '(Z|[+-]\d{2}:\d{2})$') THEN published_at ELSE published_at || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS pub, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS fet FROM landed_events)
SELECT channel, source, count(*) AS rows,
       count(*) FILTER (WHERE published_at IS NULL OR published_at = '') AS missing,
       count(*) FILTER (WHERE published_at <> '' AND pub IS NULL) AS unparseable,
       count(*) FILTER (WHERE pub > fet) AS after_fetch
FROM p GROUP BY channel, source
