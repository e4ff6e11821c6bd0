-- Rows per exact source and UTC fetch hour.
WITH h AS (SELECT source, CAST(hour(CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) AS INTEGER) AS hour FROM landed_events)
SELECT source, hour, count(*) AS articles FROM h WHERE source IS NOT NULL AND hour IS NOT NULL GROUP BY ALL
