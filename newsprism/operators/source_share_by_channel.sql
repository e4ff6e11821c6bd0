-- Articles per channel and exact source with the share within the channel.
WITH c AS (SELECT channel, source, count(*) AS articles FROM landed_events WHERE source IS NOT NULL GROUP BY channel, source)
SELECT channel, source, articles, round_even(100.0 * articles / sum(articles) OVER (PARTITION BY channel), 2) AS share FROM c
