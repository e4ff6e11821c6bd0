-- URLs grouped into stories: connected through identical normalised headlines; smallest URL labels each story.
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
)
SELECT url, label AS cluster_url, count(*) OVER (PARTITION BY label) AS cluster_size FROM lab
