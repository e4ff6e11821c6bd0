-- Rows per hour of publication at UTC+7.
WITH h AS (SELECT CAST(hour((CASE WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(published_at, '(Z|[+-]\d{2}:\d{2})$') THEN published_at ELSE published_at || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) + INTERVAL 7 HOUR) AS INTEGER) AS hour FROM landed_events)
SELECT hour, count(*) AS articles FROM h WHERE hour IS NOT NULL GROUP BY hour
