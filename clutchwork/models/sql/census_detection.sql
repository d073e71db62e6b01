WITH searches AS (
    SELECT DISTINCT count_id, site, year(survey_date) AS year, upper(trim(species, ' ')) AS species, nests_seen,
           CASE WHEN technique = 'inside' THEN 'inside' ELSE 'outside' END AS technique
    FROM nest_counts
    WHERE nests_seen >= 0 AND year(survey_date) >= 2010 AND trim(species, ' ') <> ''
      AND site IN (SELECT site FROM study_sites)
), repeats AS (
    SELECT site, year, species, technique, count(*) AS n, avg(nests_seen) AS mean, var_pop(nests_seen) AS variance
    FROM searches GROUP BY ALL
), sized AS (
    SELECT *, 1 + (SELECT coalesce(avg(nests_seen), 0) FROM searches s
                   WHERE s.site = r.site AND s.species = r.species AND s.year <> r.year) AS size
    FROM repeats r
), terms AS (
    SELECT CASE WHEN species IN ('PIPL', 'LETE') THEN species ELSE 'other species' END AS species_group, technique, n,
           n * variance / size AS scatter, (n - 1) * mean / size AS level
    FROM sized
), pooled AS (
    SELECT *, (sum(scatter) OVER alike + 0.5) / (sum(level) OVER alike + 1) AS missed
    FROM terms WINDOW alike AS (PARTITION BY species_group, technique)
)
SELECT species_group, technique, sum(n)::BIGINT AS searches,
       sum(CASE WHEN n > 1 THEN n ELSE 0 END)::BIGINT AS repeated_searches,
       least(greatest(1 - any_value(missed), 0.05), 0.99) AS detection,
       sqrt(sum((scatter - missed * level) ** 2) + 1 / 12) / (sum(level) + 1) AS standard_error,
       1 - any_value(missed) NOT BETWEEN 0.05 AND 0.99 AS clamped
FROM pooled GROUP BY species_group, technique
