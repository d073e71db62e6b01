-- uses: treatment_flags
WITH spells AS (
    SELECT site, treatment, min(year) AS first_year, max(year) AS last_year
    FROM (
        SELECT *, year - row_number() OVER (PARTITION BY site, treatment ORDER BY year) AS run
        FROM treatment_flags
        WHERE flag = 1
    )
    GROUP BY site, treatment, run
)
SELECT
    s.*,
    last_year - first_year + 1 AS years,
    (row_number() OVER (PARTITION BY s.site, s.treatment ORDER BY first_year))::INT AS spell_number,
    coalesce(flag = 0, false) AS withdrawn
FROM spells AS s
LEFT JOIN treatment_flags AS t ON s.site = t.site AND s.treatment = t.treatment AND t.year = last_year::BIGINT + 1
