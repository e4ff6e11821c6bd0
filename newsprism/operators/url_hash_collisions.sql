-- 32-bit URL hash keys shared by different URLs.
WITH u AS (SELECT DISTINCT url FROM landed_events WHERE url IS NOT NULL AND url <> '')
SELECT substr(md5(url), 1, 8) AS hash_key, count(*) AS n_urls, list_sort(list(url)) AS urls
FROM u GROUP BY hash_key HAVING count(*) >= 2
