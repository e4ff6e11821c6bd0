-- Decodable records whose key differs from the key their event implies.
WITH r AS (
  SELECT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS record_time, key, value,
         try(decode(value)) AS txt
  FROM topic_records WHERE topic IN ('news-api', 'news-rss')),
d AS (SELECT topic, "partition", "offset", try(decode(key)) AS key_text,
             json_extract_string(txt, '$.title') AS title, json_extract_string(txt, '$.url') AS url
      FROM r WHERE txt IS NOT NULL AND json_valid(txt) AND try(json_type(txt)) = 'OBJECT'),
x AS (SELECT *, CASE WHEN topic = 'news-api' THEN (CASE WHEN title IS NULL THEN 'general' ELSE coalesce((SELECT arg_min(l.category, l.priority) FROM (SELECT x.word_list, x.keyword, coalesce(x.category, (SELECT min(c.category) FROM lexicon c WHERE c.word_list = x.word_list AND c.priority = x.priority AND c.category IS NOT NULL HAVING count(DISTINCT c.category) = 1)) AS category, coalesce(x.priority, (SELECT min(p.priority) FROM lexicon p WHERE p.word_list = x.word_list AND p.category = x.category), 1073741824) AS priority FROM lexicon x) l WHERE l.word_list = 'title_category' AND l.category IS NOT NULL AND contains(lower(title), l.keyword)), 'general') END)
                     WHEN url IS NULL THEN NULL ELSE substr(md5(url), 1, 8) END AS expected_key FROM d)
SELECT topic, "partition", "offset", key_text, expected_key FROM x WHERE key_text IS DISTINCT FROM expected_key
