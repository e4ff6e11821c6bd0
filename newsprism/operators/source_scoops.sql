-- Per outlet, the stories it shares with others, those it had first, and its median lag in seconds.
WITH RECURSIVE
edges AS (
  SELECT DISTINCT url, headline FROM (
    SELECT url, nullif(trim(regexp_replace(lower(title), '[\s\x{00A0}]+', ' ', 'g'), ' '), '') AS headline
    FROM landed_events)
  WHERE url IS NOT NULL AND url <> '' AND headline IS NOT NULL),
nodes AS (SELECT DISTINCT url FROM landed_events WHERE url IS NOT NULL AND url <> ''),
lab(url, label) USING KEY (url) AS (
  SELECT url, url FROM nodes
  UNION
  SELECT e2.url, min(w.label)
  FROM lab w
  JOIN edges e1 ON e1.url = w.url
  JOIN edges e2 ON e2.headline = e1.headline
  JOIN recurring.lab cur ON cur.url = e2.url
  GROUP BY e2.url
  HAVING min(w.label) < min(cur.label)
),
stories AS (SELECT url, label AS story FROM lab),
rows_ AS (SELECT url, title, CASE WHEN source NOT IN ('', 'Unknown') THEN source END AS source, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS f FROM landed_events WHERE url IS NOT NULL AND url <> ''),
c AS (SELECT story, source, min(f) AS f FROM rows_ JOIN stories USING (url) WHERE f IS NOT NULL AND source IS NOT NULL GROUP BY ALL),
l AS (SELECT source, (epoch_us(f) - min(epoch_us(f)) OVER (PARTITION BY story)) / 1e6 AS lag FROM c
      QUALIFY count(*) OVER (PARTITION BY story) > 1)
SELECT source, count(*) AS stories, count(*) FILTER (lag = 0) AS firsts, median(lag) AS median_lag_s FROM l GROUP BY source
