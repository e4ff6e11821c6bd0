-- Per UTC day, the 15 stories that most outlets carried, with the hour of most rows.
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
r AS (SELECT CAST(f AS DATE) AS day, CAST(hour(f) AS INTEGER) AS jam, story, title, source FROM rows_ JOIN stories USING (url) WHERE f IS NOT NULL),
h AS (SELECT day, story, jam, row_number() OVER (PARTITION BY day, story ORDER BY count(*) DESC, jam) AS place FROM r GROUP BY day, story, jam),
s AS (SELECT day, story, min(title) AS title, count(DISTINCT source) AS sources, count(*) AS rows FROM r GROUP BY day, story)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY sources DESC, rows DESC, story) AS INTEGER) AS rank,
       story, title, sources, rows, jam AS peak_jam
FROM s JOIN h USING (day, story) WHERE place = 1
QUALIFY rank <= 15
