-- uses: saved_study_rows
WITH listed AS (
    SELECT unnest(
        ['nest_exposure', 'chick_exposure', 'clean_nest_exposure', 'clean_chick_exposure', 'brood_proportions']
    ) AS table_name
)
SELECT
    table_name,
    count(year) AS row_count,
    count(DISTINCT site) AS sites,
    coalesce(sum(exposure), 0)::BIGINT AS exposure_days,
    min(year) AS first_year,
    max(year) AS last_year
FROM listed LEFT JOIN saved_study_rows USING (table_name)
GROUP BY table_name
