-- First accepted article per dedup URL over both providers, categorised by headline.
WITH r AS (
  SELECT response_id, provider, fetched_at AT TIME ZONE 'UTC' AS fetched_at, body FROM api_responses
  WHERE provider IN ('gnews', 'newsapi') AND http_status = 200 AND body IS NOT NULL
    AND json_valid(body) AND try(json_type(body)) = 'OBJECT' AND try(json_type(body, '$.articles')) = 'ARRAY'),
p AS (
  SELECT response_id, provider, fetched_at, body,
         unnest(range(CAST(json_array_length(body, '$.articles') AS BIGINT))) AS pos
  FROM r),
e AS (
  SELECT response_id, provider, fetched_at, CAST(pos AS INTEGER) AS pos,
         json_extract(body, '$.articles[' || pos || ']') AS art
  FROM p),
a AS (
  SELECT response_id, pos, provider, fetched_at,
         CASE WHEN json_type(art, '$.title') IS NULL THEN '' WHEN json_type(art, '$.title') = 'NULL' THEN NULL ELSE json_extract_string(art, '$.title') END AS title,
         CASE WHEN json_type(art, '$.description') IS NULL THEN '' WHEN json_type(art, '$.description') = 'NULL' THEN NULL ELSE json_extract_string(art, '$.description') END AS description,
         CASE WHEN json_type(art, '$.url') IS NULL THEN '' WHEN json_type(art, '$.url') = 'NULL' THEN NULL ELSE json_extract_string(art, '$.url') END AS url,
         CASE WHEN json_type(art, '$.link') IS NULL THEN NULL WHEN json_type(art, '$.link') = 'NULL' THEN NULL ELSE json_extract_string(art, '$.link') END AS link,
         CASE WHEN provider = 'newsapi' THEN CASE WHEN json_type(art, '$.urlToImage') IS NULL THEN '' WHEN json_type(art, '$.urlToImage') = 'NULL' THEN NULL ELSE json_extract_string(art, '$.urlToImage') END ELSE CASE WHEN json_type(art, '$.image') IS NULL THEN '' WHEN json_type(art, '$.image') = 'NULL' THEN NULL ELSE json_extract_string(art, '$.image') END END AS image,
         CASE WHEN json_type(art, '$.source') IS NULL OR json_type(art, '$.source.name') IS NULL THEN 'Unknown' WHEN json_type(art, '$.source.name') = 'NULL' THEN NULL ELSE json_extract_string(art, '$.source.name') END AS source,
         CASE WHEN json_type(art, '$.publishedAt') IS NULL THEN '' WHEN json_type(art, '$.publishedAt') = 'NULL' THEN NULL ELSE json_extract_string(art, '$.publishedAt') END AS published_raw
  FROM e WHERE json_type(art) = 'OBJECT' AND (json_type(art, '$.source') IS NULL OR json_type(art, '$.source') = 'OBJECT')),
k AS (SELECT *, coalesce(nullif(url, ''), link, '') AS dedup_url,
             row_number() OVER (PARTITION BY coalesce(nullif(url, ''), link, '') ORDER BY fetched_at, response_id, pos) AS n
      FROM a)
SELECT dedup_url, response_id, pos, provider, CASE WHEN title IS NULL THEN 'general' ELSE coalesce((SELECT arg_min(l.category, l.priority) FROM (SELECT x.word_list, x.keyword, coalesce(x.category, (SELECT min(c.category) FROM lexicon c WHERE c.word_list = x.word_list AND c.priority = x.priority AND c.category IS NOT NULL HAVING count(DISTINCT c.category) = 1)) AS category, coalesce(x.priority, (SELECT min(p.priority) FROM lexicon p WHERE p.word_list = x.word_list AND p.category = x.category), 1073741824) AS priority FROM lexicon x) l WHERE l.word_list = 'title_category' AND l.category IS NOT NULL AND contains(lower(title), l.keyword)), 'general') END AS category,
       title, description, url, image, source, published_raw AS published_at, fetched_at
FROM k WHERE n = 1
