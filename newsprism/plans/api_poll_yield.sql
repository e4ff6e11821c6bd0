-- Per provider and fetch day: responses, usable responses, articles, rejects and new articles.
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
base AS (
  SELECT provider, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS responses,
         count(*) FILTER (WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND try(json_type(body)) = 'OBJECT'
                          AND try(json_type(body, '$.articles')) = 'ARRAY') AS ok_responses
  FROM api_responses WHERE provider IN ('gnews', 'newsapi') GROUP BY ALL),
acc AS (SELECT provider, CAST(fetched_at AS DATE) AS day, count(*) AS articles FROM a GROUP BY ALL),
rej AS (SELECT provider, CAST(fetched_at AS DATE) AS day, count(*) AS rejected FROM e WHERE NOT (json_type(art) = 'OBJECT' AND (json_type(art, '$.source') IS NULL OR json_type(art, '$.source') = 'OBJECT')) GROUP BY ALL),
k AS (SELECT provider, fetched_at,
             row_number() OVER (PARTITION BY coalesce(nullif(url, ''), link, '') ORDER BY fetched_at, response_id, pos) AS n FROM a),
new AS (SELECT provider, CAST(fetched_at AS DATE) AS day, count(*) AS new_articles FROM k WHERE n = 1 GROUP BY ALL)
SELECT base.provider, base.day, responses, ok_responses, coalesce(articles, 0) AS articles,
       coalesce(rejected, 0) AS rejected, coalesce(new_articles, 0) AS new_articles
FROM base LEFT JOIN acc USING (provider, day) LEFT JOIN rej USING (provider, day) LEFT JOIN new USING (provider, day)
