-- Every brood with its share of fledged chicks.
-- uses: brood_statuses
WITH divided AS (
    SELECT
        *,
        CASE
            WHEN max_chicks IS NULL OR max_fledged = 0 THEN 0
            ELSE coalesce(max_fledged::DOUBLE, '-Infinity'::DOUBLE)
                * if(max_chicks = 0, 'Infinity'::DOUBLE, 1) / if(max_chicks = 0, 1, max_chicks)
        END AS ratio
    FROM brood_statuses
)
SELECT
    *,
    CASE WHEN ratio > 1 THEN 1 WHEN ratio < 0 THEN 0 ELSE ratio END AS proportion,
    CASE WHEN ratio > 1 THEN 'Above 1' WHEN ratio < 0 THEN 'Negative' ELSE 'Good' END AS prop_flag,
    year(first_date)::INT AS year
FROM divided
