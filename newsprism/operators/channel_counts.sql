-- Rows per channel and in total, with rows carrying any time text.
SELECT channel, count(*) AS rows, count(*) FILTER (WHERE timestamp IS NOT NULL OR published_at IS NOT NULL) AS timed_rows
FROM landed_events GROUP BY ROLLUP (channel)
