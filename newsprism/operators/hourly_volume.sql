-- Rows per UTC hour of the fetch time, with an hour label.
WITH h AS (SELECT CAST(hour(CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) AS INTEGER) AS jam FROM landed_events)
SELECT jam, count(*) AS jumlah_artikel, printf('%02d:00 - %02d:00', jam, jam + 1) AS label
FROM h WHERE jam IS NOT NULL GROUP BY jam
