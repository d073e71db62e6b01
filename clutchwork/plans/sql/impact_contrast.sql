-- uses: predation_gaps
SELECT
    treatment, site,
    (count(*) FILTER (period = 'before'))::INT AS years_before,
    (count(*) FILTER (period = 'after'))::INT AS years_after,
    avg(gap) FILTER (period = 'before') AS gap_before,
    avg(gap) FILTER (period = 'after') AS gap_after,
    gap_after - gap_before AS effect
FROM predation_gaps
GROUP BY treatment, site
HAVING years_before > 0 AND years_after > 0
