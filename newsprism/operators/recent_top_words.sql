-- Top 20 words among rows fetched in the last 24 hours of the data.
WITH f AS (SELECT title, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS t FROM landed_events),
r AS (SELECT title FROM f WHERE t > (SELECT max(t) FROM f) - INTERVAL 24 HOUR AND t <= (SELECT max(t) FROM f)),
words AS (
  SELECT w.word
  FROM (SELECT unnest(string_split(lower(title), ' ')) AS word FROM r WHERE title IS NOT NULL) w
  WHERE length(w.word) > 3
    AND regexp_full_match(w.word, '[a-z0-9]+')
    AND w.word NOT IN (SELECT keyword FROM lexicon WHERE word_list = 'stopword')
),
counts AS (SELECT word, count(*) AS count FROM words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 20
