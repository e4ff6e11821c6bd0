-- The 50 newest rows by arrival per channel, ranked.
WITH a AS (SELECT *, CASE WHEN regexp_full_match(consumer_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(consumer_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN consumer_timestamp ELSE consumer_timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS arr, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS f FROM landed_events),
r AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY arr DESC, f DESC NULLS LAST, url ASC NULLS LAST, title ASC NULLS LAST) AS rank
      FROM a WHERE arr IS NOT NULL)
SELECT channel, CAST(rank AS INTEGER) AS rank, title, description, summary, url, image, source, published_at, "timestamp",
       api_source, rss_source, consumer_timestamp
FROM r WHERE rank <= 50
