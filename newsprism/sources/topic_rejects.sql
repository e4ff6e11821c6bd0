-- Ingest-topic records whose value cannot be decoded, with the reason.
WITH r AS (
  SELECT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS record_time, key, value,
         try(decode(value)) AS txt
  FROM topic_records WHERE topic IN ('news-api', 'news-rss'))
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN 'null_value' WHEN txt IS NULL OR NOT json_valid(txt) THEN 'not_json' ELSE 'not_object' END AS reason
FROM r WHERE NOT (txt IS NOT NULL AND json_valid(txt) AND try(json_type(txt)) = 'OBJECT') OR txt IS NULL
