-- uses: scoped_visits
SELECT
    nest,
    count(DISTINCT species) AS species_count,
    count(DISTINCT site) AS site_count,
    count(DISTINCT year) AS year_count,
    count(*) AS visits,
    min(visit_date) AS first_date,
    max(visit_date) AS last_date,
    max(gap)::INT AS longest_gap
FROM (SELECT *, visit_date - lag(visit_date) OVER (PARTITION BY nest ORDER BY visit_date) AS gap FROM scoped_visits)
GROUP BY nest
HAVING species_count > 1 OR site_count > 1 OR year_count > 1
