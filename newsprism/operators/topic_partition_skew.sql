-- Records per topic, partition and decoded key, with the share within the topic.
WITH c AS (SELECT topic, partition, decode(key) AS key_text, count(*) AS records FROM topic_records GROUP BY ALL)
SELECT topic, partition, key_text, records, round_even(100.0 * records / sum(records) OVER (PARTITION BY topic), 2) AS share FROM c
