-- Category of every distinct headline, with its landed rows.
WITH t AS (SELECT title, count(*) AS rows FROM landed_events GROUP BY title)
SELECT title, CASE WHEN title IS NULL THEN 'general' ELSE coalesce((SELECT arg_min(l.category, l.priority) FROM (SELECT x.word_list, x.keyword, coalesce(x.category, (SELECT min(c.category) FROM lexicon c WHERE c.word_list = x.word_list AND c.priority = x.priority AND c.category IS NOT NULL HAVING count(DISTINCT c.category) = 1)) AS category, coalesce(x.priority, (SELECT min(p.priority) FROM lexicon p WHERE p.word_list = x.word_list AND p.category = x.category), 1073741824) AS priority FROM lexicon x) l WHERE l.word_list = 'title_category' AND l.category IS NOT NULL AND contains(lower(title), l.keyword)), 'general') END AS category, rows FROM t
