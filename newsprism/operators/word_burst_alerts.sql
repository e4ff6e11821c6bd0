-- Words whose daily count is at least 10 and at least 3 times their mean over the up to 7 days of data before.
WITH d AS (SELECT CAST((CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) AS DATE) AS day, title FROM landed_events),
words AS (
  SELECT w.word, w.day
  FROM (SELECT day, unnest(string_split(lower(title), ' ')) AS word FROM d WHERE day IS NOT NULL AND title IS NOT NULL) w
  WHERE length(w.word) > 3
    AND regexp_full_match(w.word, '[a-z0-9]+')
    AND w.word NOT IN (SELECT keyword FROM lexicon WHERE word_list = 'stopword')
),
daily AS (SELECT word, day, count(*) AS count FROM words GROUP BY word, day),
scored AS (
  SELECT word, day, count,
         coalesce(sum(count) OVER (PARTITION BY word ORDER BY day RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) / CAST(least(7, day - (SELECT min(day) FROM d)) AS DOUBLE) AS trailing_mean
  FROM daily)
SELECT word, day, count, trailing_mean, CASE WHEN trailing_mean > 0 THEN count / trailing_mean END AS burst_ratio
FROM scored WHERE day > (SELECT min(day) FROM d) AND count >= 10 AND count >= 3.0 * trailing_mean
