-- Null, empty, blank and distinct counts of every text field per channel.
SELECT channel, 'title' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "title" IS NULL) AS nulls,
       count(*) FILTER (WHERE "title" = '') AS empties,
       count(*) FILTER (WHERE "title" <> '' AND regexp_full_match("title", '[ \t\n\x0B\f\r]+')) AS blanks,
       count(DISTINCT "title") AS distinct_values
FROM landed_events GROUP BY channel
UNION ALL
SELECT channel, 'description' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "description" IS NULL) AS nulls,
       count(*) FILTER (WHERE "description" = '') AS empties,
       count(*) FILTER (WHERE "description" <> '' AND regexp_full_match("description", '[ \t\n\x0B\f\r]+')) AS blanks,
       count(DISTINCT "description") AS distinct_values
FROM landed_events GROUP BY channel
UNION ALL
SELECT channel, 'summary' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "summary" IS NULL) AS nulls,
       count(*) FILTER (WHERE "summary" = '') AS empties,
       count(*) FILTER (WHERE "summary" <> '' AND regexp_full_match("summary", '[ \t\n\x0B\f\r]+')) AS blanks,
       count(DISTINCT "summary") AS distinct_values
FROM landed_events GROUP BY channel
UNION ALL
SELECT channel, 'url' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "url" IS NULL) AS nulls,
       count(*) FILTER (WHERE "url" = '') AS empties,
       count(*) FILTER (WHERE "url" <> '' AND regexp_full_match("url", '[ \t\n\x0B\f\r]+')) AS blanks,
       count(DISTINCT "url") AS distinct_values
FROM landed_events GROUP BY channel
UNION ALL
SELECT channel, 'image' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "image" IS NULL) AS nulls,
       count(*) FILTER (WHERE "image" = '') AS empties,
       count(*) FILTER (WHERE "image" <> '' AND regexp_full_match("image", '[ \t\n\x0B\f\r]+')) AS blanks,
       count(DISTINCT "image") AS distinct_values
FROM landed_events GROUP BY channel
UNION ALL
SELECT channel, 'source' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "source" IS NULL) AS nulls,
       count(*) FILTER (WHERE "source" = '') AS empties,
       count(*) FILTER (WHERE "source" <> '' AND regexp_full_match("source", '[ \t\n\x0B\f\r]+')) AS blanks,
       count(DISTINCT "source") AS distinct_values
FROM landed_events GROUP BY channel
UNION ALL
SELECT channel, 'published_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "published_at" IS NULL) AS nulls,
       count(*) FILTER (WHERE "published_at" = '') AS empties,
       count(*) FILTER (WHERE "published_at" <> '' AND regexp_full_match("published_at", '[ \t\n\x0B\f\r]+')) AS blanks,
       count(DISTINCT "published_at") AS distinct_values
FROM landed_events GROUP BY channel
UNION ALL
SELECT channel, 'timestamp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "timestamp" IS NULL) AS nulls,
       count(*) FILTER (WHERE "timestamp" = '') AS empties,
       count(*) FILTER (WHERE "timestamp" <> '' AND regexp_full_match("timestamp", '[ \t\n\x0B\f\r]+')) AS blanks,
       count(DISTINCT "timestamp") AS distinct_values
FROM landed_events GROUP BY channel
UNION ALL
SELECT channel, 'api_source' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "api_source" IS NULL) AS nulls,
       count(*) FILTER (WHERE "api_source" = '') AS empties,
       count(*) FILTER (WHERE "api_source" <> '' AND regexp_full_match("api_source", '[ \t\n\x0B\f\r]+')) AS blanks,
       count(DISTINCT "api_source") AS distinct_values
FROM landed_events GROUP BY channel
UNION ALL
SELECT channel, 'rss_source' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "rss_source" IS NULL) AS nulls,
       count(*) FILTER (WHERE "rss_source" = '') AS empties,
       count(*) FILTER (WHERE "rss_source" <> '' AND regexp_full_match("rss_source", '[ \t\n\x0B\f\r]+')) AS blanks,
       count(DISTINCT "rss_source") AS distinct_values
FROM landed_events GROUP BY channel
UNION ALL
SELECT channel, 'consumer_timestamp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "consumer_timestamp" IS NULL) AS nulls,
       count(*) FILTER (WHERE "consumer_timestamp" = '') AS empties,
       count(*) FILTER (WHERE "consumer_timestamp" <> '' AND regexp_full_match("consumer_timestamp", '[ \t\n\x0B\f\r]+')) AS blanks,
       count(DISTINCT "consumer_timestamp") AS distinct_values
FROM landed_events GROUP BY channel
