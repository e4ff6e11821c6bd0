-- Per headline word and fetch day: occurrences and distinct non-null sources using it.
WITH d AS (SELECT CAST((CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) AS DATE) AS day, source, title FROM landed_events),
words AS (
  SELECT w.word, w.day, w.source
  FROM (SELECT day, source, unnest(string_split(lower(title), ' ')) AS word FROM d WHERE day IS NOT NULL AND title IS NOT NULL) w
  WHERE length(w.word) > 3
    AND regexp_full_match(w.word, '[a-z0-9]+')
    AND w.word NOT IN (SELECT keyword FROM lexicon WHERE word_list = 'stopword')
)
SELECT word, day, count(*) AS count, count(DISTINCT source) AS sources FROM words GROUP BY word, day
