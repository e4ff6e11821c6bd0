-- Articles per exact source and share of all rows with a source, half-even rounding.
WITH c AS (SELECT source, count(*) AS jumlah_artikel FROM landed_events WHERE source IS NOT NULL GROUP BY source)
SELECT source, jumlah_artikel, round_even(100.0 * jumlah_artikel / sum(jumlah_artikel) OVER (), 2) AS persentase FROM c
