-- uses: stage_outcomes
WITH days AS (
    SELECT site, year, species, first_date + day::INT AS date, count(*) AS active, count(*) FILTER (day = 0) AS found
    FROM (SELECT *, unnest(generate_series(0, exposure)) AS day FROM stage_outcomes WHERE stage = 'nest')
    GROUP BY ALL
)
SELECT
    site, year, species, sum(found)::BIGINT AS nests, max(active) AS peak_nests,
    first(date ORDER BY active DESC, date) AS peak_date
FROM days
GROUP BY site, year, species
