-- Top 10 headline words of each exact source.
WITH words AS (
  SELECT w.word, w.source
  FROM (SELECT source, unnest(string_split(lower(title), ' ')) AS word FROM landed_events WHERE source IS NOT NULL AND title IS NOT NULL) w
  WHERE length(w.word) > 3
    AND regexp_full_match(w.word, '[a-z0-9]+')
    AND w.word NOT IN (SELECT keyword FROM lexicon WHERE word_list = 'stopword')
),
c AS (SELECT source, word, count(*) AS count FROM words GROUP BY source, word),
r AS (SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY count DESC, word) AS INTEGER) AS rank, word, count FROM c)
SELECT * FROM r WHERE rank <= 10
