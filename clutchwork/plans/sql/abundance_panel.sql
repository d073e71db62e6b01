-- uses: scoped_visits
WITH grid AS (
    SELECT site, year, unnest(['PIPL', 'LETE']) AS species
    FROM (SELECT site, unnest(generate_series(2010, 2025))::INT AS year FROM study_sites)
),
found AS (
    SELECT * FROM scoped_visits QUALIFY row_number() OVER (PARTITION BY nest ORDER BY visit_date, seq) = 1
),
counts AS (
    SELECT site, year, species, count(seq) AS nests FROM grid LEFT JOIN found USING (site, year, species) GROUP BY ALL
)
SELECT
    site, year, species, nests,
    lag(nests) OVER (PARTITION BY site, species ORDER BY year) AS previous_nests,
    ln((nests + 1) / (previous_nests + 1)) AS log_growth,
    coalesce(COLUMNS(['exterior_fence', 'entry_fence', 'interior_fence', 'lights']), 0)
FROM counts LEFT JOIN site_management USING (site, year)
