-- Landed events as keyed topic records: category or URL hash key, the channel's fields as JSON.
SELECT CASE WHEN channel = 'api' THEN 'news-api' ELSE 'news-rss' END AS topic,
       CASE WHEN channel = 'api' THEN (CASE WHEN title IS NULL THEN 'general' ELSE coalesce((SELECT arg_min(l.category, l.priority) FROM (SELECT x.word_list, x.keyword, coalesce(x.category, (SELECT min(c.category) FROM lexicon c WHERE c.word_list = x.word_list AND c.priority = x.priority AND c.category IS NOT NULL HAVING count(DISTINCT c.category) = 1)) AS category, coalesce(x.priority, (SELECT min(p.priority) FROM lexicon p WHERE p.word_list = x.word_list AND p.category = x.category), 1073741824) AS priority FROM lexicon x) l WHERE l.word_list = 'title_category' AND l.category IS NOT NULL AND contains(lower(title), l.keyword)), 'general') END)
            WHEN url IS NULL THEN NULL ELSE substr(md5(url), 1, 8) END AS key,
       CASE WHEN channel = 'api' THEN json_object('title', "title", 'description', "description", 'url', "url", 'image', "image", 'source', "source", 'published_at', "published_at", 'timestamp', "timestamp", 'api_source', "api_source", 'consumer_timestamp', "consumer_timestamp")::VARCHAR ELSE json_object('title', "title", 'url', "url", 'summary', "summary", 'source', "source", 'published_at', "published_at", 'timestamp', "timestamp", 'rss_source', "rss_source", 'consumer_timestamp', "consumer_timestamp")::VARCHAR END AS value
FROM landed_events
