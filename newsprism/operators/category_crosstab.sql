-- Headline category against URL category over rows with both, with agreement.
WITH c AS (SELECT coalesce((SELECT arg_min(l.category, l.priority) FROM (SELECT x.word_list, x.keyword, coalesce(x.category, (SELECT min(c.category) FROM lexicon c WHERE c.word_list = x.word_list AND c.priority = x.priority AND c.category IS NOT NULL HAVING count(DISTINCT c.category) = 1)) AS category, coalesce(x.priority, (SELECT min(p.priority) FROM lexicon p WHERE p.word_list = x.word_list AND p.category = x.category), 1073741824) AS priority FROM lexicon x) l WHERE l.word_list = 'title_category' AND l.category IS NOT NULL AND contains(lower(title), l.keyword)), 'general') AS title_category, coalesce((SELECT arg_min(l.category, l.priority) FROM (SELECT x.word_list, x.keyword, coalesce(x.category, (SELECT min(c.category) FROM lexicon c WHERE c.word_list = x.word_list AND c.priority = x.priority AND c.category IS NOT NULL HAVING count(DISTINCT c.category) = 1)) AS category, coalesce(x.priority, (SELECT min(p.priority) FROM lexicon p WHERE p.word_list = x.word_list AND p.category = x.category), 1073741824) AS priority FROM lexicon x) l WHERE l.word_list = 'url_category' AND l.category IS NOT NULL AND contains(lower(url), l.keyword)), 'general') AS url_category
           FROM landed_events WHERE title IS NOT NULL AND url IS NOT NULL AND url <> '')
SELECT title_category, url_category, count(*) AS rows, title_category = url_category AS agree FROM c GROUP BY ALL
