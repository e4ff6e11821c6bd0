-- Decodable ingest-topic records as event rows.
WITH r AS (
  SELECT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS record_time, key, value,
         try(decode(value)) AS txt
  FROM topic_records WHERE topic IN ('news-api', 'news-rss'))
SELECT topic, "partition", "offset", record_time, CASE topic WHEN 'news-api' THEN 'api' ELSE 'rss' END AS channel,
       try(decode(key)) AS key_text,
       json_extract_string(txt, '$.title') AS title, json_extract_string(txt, '$.description') AS description, json_extract_string(txt, '$.summary') AS summary, json_extract_string(txt, '$.url') AS url, json_extract_string(txt, '$.image') AS image, json_extract_string(txt, '$.source') AS source, json_extract_string(txt, '$.published_at') AS published_at, json_extract_string(txt, '$.timestamp') AS "timestamp", json_extract_string(txt, '$.api_source') AS api_source, json_extract_string(txt, '$.rss_source') AS rss_source, json_extract_string(txt, '$.consumer_timestamp') AS consumer_timestamp
FROM r WHERE txt IS NOT NULL AND json_valid(txt) AND try(json_type(txt)) = 'OBJECT'
