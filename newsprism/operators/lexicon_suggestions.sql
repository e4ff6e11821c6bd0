-- Words of headlines without a keyword that speak most for the category of the URL, by chi-squared.
WITH d AS (SELECT DISTINCT title, url FROM landed_events),
f AS (SELECT title, url, coalesce((SELECT arg_min(l.category, l.priority) FROM (SELECT x.word_list, x.keyword, coalesce(x.category, (SELECT min(c.category) FROM lexicon c WHERE c.word_list = x.word_list AND c.priority = x.priority AND c.category IS NOT NULL HAVING count(DISTINCT c.category) = 1)) AS category, coalesce(x.priority, (SELECT min(p.priority) FROM lexicon p WHERE p.word_list = x.word_list AND p.category = x.category), 1073741824) AS priority FROM lexicon x) l WHERE l.word_list = 'title_category' AND l.category IS NOT NULL AND contains(lower(title), l.keyword)), 'general') AS filed,
             coalesce((SELECT arg_min(l.category, l.priority) FROM (SELECT x.word_list, x.keyword, coalesce(x.category, (SELECT min(c.category) FROM lexicon c WHERE c.word_list = x.word_list AND c.priority = x.priority AND c.category IS NOT NULL HAVING count(DISTINCT c.category) = 1)) AS category, coalesce(x.priority, (SELECT min(p.priority) FROM lexicon p WHERE p.word_list = x.word_list AND p.category = x.category), 1073741824) AS priority FROM lexicon x) l WHERE l.word_list = 'url_category' AND l.category IS NOT NULL AND contains(lower(url), l.keyword)), 'general') AS category FROM d),
a AS (SELECT title, url, category FROM f WHERE filed = 'general' AND category <> 'general'),
w AS (SELECT category, unnest(list_distinct(string_split(lower(title), ' '))) AS word FROM a WHERE title IS NOT NULL),
c AS (SELECT word, category, count(*) AS word_in_category, CAST(sum(count(*)) OVER (PARTITION BY word) AS BIGINT) AS with_word
      FROM w WHERE length(word) > 3 AND regexp_full_match(word, '[a-z0-9]+')
        AND word NOT IN (SELECT keyword FROM lexicon WHERE word_list = 'stopword')
      GROUP BY word, category),
s AS (SELECT category, count(*) AS in_category, CAST(sum(count(*)) OVER () AS BIGINT) AS n FROM a GROUP BY category),
x AS (SELECT category, word, word_in_category, with_word,
             n * pow(word_in_category * n - with_word * in_category, 2)
               / (CAST(with_word * (n - with_word) AS DOUBLE) * (in_category * (n - in_category))) AS score
      FROM c JOIN s USING (category) WHERE word_in_category * n > with_word * in_category)
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, word_in_category, with_word, score
FROM x QUALIFY rank <= 20
