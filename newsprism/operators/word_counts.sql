-- Occurrences of every headline word over all landed rows.
WITH words AS (
  SELECT w.word
  FROM (SELECT unnest(string_split(lower(title), ' ')) AS word FROM landed_events WHERE title IS NOT NULL) w
  WHERE length(w.word) > 3
    AND regexp_full_match(w.word, '[a-z0-9]+')
    AND w.word NOT IN (SELECT keyword FROM lexicon WHERE word_list = 'stopword')
)
SELECT word, count(*) AS count FROM words GROUP BY word
