-- uses: treatment_flags
SELECT
    treatment, site, year,
    min(year) FILTER (flag = 1) OVER (PARTITION BY treatment, site) AS start_year,
    CASE
        WHEN start_year IS NULL THEN 'control'
        WHEN year < start_year THEN 'before'
        WHEN flag = 1 THEN 'after'
        ELSE 'withdrawn'
    END AS period
FROM treatment_flags
WHERE flag IN (0, 1) AND site IN (SELECT site FROM study_sites)
