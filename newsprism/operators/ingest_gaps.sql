-- The ten longest stretches without a fetched article per channel, in whole minutes.
WITH m AS (SELECT DISTINCT channel, date_trunc('minute', CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) AS minute FROM landed_events),
g AS (SELECT channel, lag(minute) OVER (PARTITION BY channel ORDER BY minute) AS last_before, minute AS first_after
      FROM m WHERE minute IS NOT NULL),
d AS (SELECT channel, last_before, first_after,
             CAST((epoch(first_after) - epoch(last_before)) / 60 - 1 AS BIGINT) AS gap_minutes
      FROM g WHERE last_before IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY gap_minutes DESC, last_before) AS rank FROM d WHERE gap_minutes > 0)
SELECT channel, CAST(rank AS INTEGER) AS rank, last_before, first_after, gap_minutes FROM r WHERE rank <= 10
