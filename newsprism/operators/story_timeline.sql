-- Per story: its URLs, landed rows, first and last fetch, channels and distinct sources.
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
clusters AS (SELECT url, label AS cluster_url, count(*) OVER (PARTITION BY label) AS cluster_size FROM lab),
rows_ AS (SELECT url, channel, source, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS f FROM landed_events WHERE url IS NOT NULL AND url <> '')
SELECT c.cluster_url, max(c.cluster_size) AS urls, count(*) AS rows, min(r.f) AS first_fetch, max(r.f) AS last_fetch,
       list_sort(list(DISTINCT r.channel)) AS channels, count(DISTINCT r.source) AS sources
FROM rows_ r JOIN clusters c USING (url)
GROUP BY c.cluster_url
