-- uses: brood_visits
WITH broods AS (
    SELECT
        nest,
        first(COLUMNS(['species', 'site', 'technique']) ORDER BY visit_date, seq),
        last(chick_status ORDER BY visit_date, seq) AS last_status,
        min(visit_date) AS first_date,
        max(visit_date) AS last_date,
        dayofyear(min(visit_date))::INT AS julian_day,
        (max(visit_date) - min(visit_date))::INT AS exposure,
        max(n_15day) AS max_chicks,
        max(n_fledge_age) AS max_fledged
    FROM brood_visits
    GROUP BY nest
)
SELECT
    *,
    if(exposure > CASE species WHEN 'PIPL' THEN 27 WHEN 'LETE' THEN 20 END, 'Fledged', last_status) AS final_status
FROM broods
