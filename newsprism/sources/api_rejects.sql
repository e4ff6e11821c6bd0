-- Rejected responses (unknown provider, bad body) and articles (bad article, bad source).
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
  FROM p)
SELECT response_id, CAST(NULL AS INTEGER) AS pos, 'unknown_provider' AS reason FROM api_responses
WHERE provider NOT IN ('gnews', 'newsapi')
UNION ALL
SELECT response_id, CAST(NULL AS INTEGER), 'bad_body' FROM api_responses
WHERE provider IN ('gnews', 'newsapi') AND http_status = 200
  AND (body IS NULL OR NOT json_valid(body) OR try(json_type(body)) <> 'OBJECT')
UNION ALL
SELECT response_id, pos, CASE WHEN json_type(art) <> 'OBJECT' THEN 'bad_article' ELSE 'bad_source' END FROM e
WHERE NOT (json_type(art) = 'OBJECT' AND (json_type(art, '$.source') IS NULL OR json_type(art, '$.source') = 'OBJECT'))
