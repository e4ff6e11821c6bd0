-- The 50 pairs of distinct words sharing the most headlines.
WITH rows_ AS (SELECT row_number() OVER () AS rid, title FROM landed_events WHERE title IS NOT NULL),
words AS (
  SELECT w.word, w.rid
  FROM (SELECT rid, unnest(string_split(lower(title), ' ')) AS word FROM rows_) w
  WHERE length(w.word) > 3
    AND regexp_full_match(w.word, '[a-z0-9]+')
    AND w.word NOT IN (SELECT keyword FROM lexicon WHERE word_list = 'stopword')
),
d AS (SELECT DISTINCT rid, word FROM words),
p AS (SELECT a.word AS word_a, b.word AS word_b, count(*) AS count FROM d a JOIN d b ON a.rid = b.rid AND a.word < b.word GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word_a, word_b) AS INTEGER) AS rank, word_a, word_b, count
FROM p ORDER BY count DESC, word_a, word_b LIMIT 50
