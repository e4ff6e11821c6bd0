-- Source names differing only in case or surrounding white space.
WITH n AS (SELECT source, count(*) AS rows,
                  lower(regexp_replace(source, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS normalised
           FROM landed_events WHERE source IS NOT NULL GROUP BY source)
SELECT normalised, list_sort(list(source)) AS variants, sum(rows) AS rows FROM n GROUP BY normalised HAVING count(*) >= 2
