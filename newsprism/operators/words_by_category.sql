-- Top 10 headline words of each article category.
WITH cat AS (SELECT title, CASE WHEN channel = 'api' THEN coalesce((SELECT arg_min(l.category, l.priority) FROM (SELECT x.word_list, x.keyword, coalesce(x.category, (SELECT min(c.category) FROM lexicon c WHERE c.word_list = x.word_list AND c.priority = x.priority AND c.category IS NOT NULL HAVING count(DISTINCT c.category) = 1)) AS category, coalesce(x.priority, (SELECT min(p.priority) FROM lexicon p WHERE p.word_list = x.word_list AND p.category = x.category), 1073741824) AS priority FROM lexicon x) l WHERE l.word_list = 'title_category' AND l.category IS NOT NULL AND contains(lower(title), l.keyword)), 'general') ELSE coalesce((SELECT arg_min(l.category, l.priority) FROM (SELECT x.word_list, x.keyword, coalesce(x.category, (SELECT min(c.category) FROM lexicon c WHERE c.word_list = x.word_list AND c.priority = x.priority AND c.category IS NOT NULL HAVING count(DISTINCT c.category) = 1)) AS category, coalesce(x.priority, (SELECT min(p.priority) FROM lexicon p WHERE p.word_list = x.word_list AND p.category = x.category), 1073741824) AS priority FROM lexicon x) l WHERE l.word_list = 'url_category' AND l.category IS NOT NULL AND contains(lower(url), l.keyword)), 'general') END AS category FROM landed_events),
words AS (
  SELECT w.word, w.category
  FROM (SELECT category, unnest(string_split(lower(title), ' ')) AS word FROM cat WHERE title IS NOT NULL) w
  WHERE length(w.word) > 3
    AND regexp_full_match(w.word, '[a-z0-9]+')
    AND w.word NOT IN (SELECT keyword FROM lexicon WHERE word_list = 'stopword')
),
c AS (SELECT category, word, count(*) AS count FROM words GROUP BY category, word),
r AS (SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY count DESC, word) AS INTEGER) AS rank, word, count FROM c)
SELECT * FROM r WHERE rank <= 10
