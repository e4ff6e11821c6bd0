-- The 20 most frequent headline words, ties by word, ranked 1..20.
WITH words AS (
  SELECT w.word
  FROM (SELECT unnest(string_split(lower(title), ' ')) AS word FROM landed_events WHERE title IS NOT NULL) w
  WHERE length(w.word) > 3
    AND regexp_full_match(w.word, '[a-z0-9]+')
    AND w.word NOT IN (SELECT keyword FROM lexicon WHERE word_list = 'stopword')
),
counts AS (SELECT word, count(*) AS count FROM words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 20
