-- Rows, rows with a URL, distinct URLs and repeated rows per channel and source.
SELECT channel, source, count(*) AS rows,
       count(*) FILTER (WHERE url IS NOT NULL AND url <> '') AS url_rows,
       count(DISTINCT url) FILTER (WHERE url IS NOT NULL AND url <> '') AS distinct_urls,
       count(*) FILTER (WHERE url IS NOT NULL AND url <> '') - count(DISTINCT url) FILTER (WHERE url IS NOT NULL AND url <> '') AS repeated_rows
FROM landed_events GROUP BY channel, source
