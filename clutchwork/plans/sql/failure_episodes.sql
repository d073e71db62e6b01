-- uses: stage_outcomes
WITH lost AS (
    SELECT
        *,
        coalesce(last_date - lag(last_date) OVER (PARTITION BY site, outcome ORDER BY last_date) > 3, true) AS opens
    FROM stage_outcomes
    WHERE failed
),
chained AS (
    SELECT *, max(last_date) FILTER (opens) OVER (PARTITION BY site, outcome ORDER BY last_date) AS start_date FROM lost
)
SELECT
    site, outcome, start_date, max(last_date) AS end_date, count(*) AS losses,
    count(*) FILTER (stage = 'chick') AS brood_losses
FROM chained
GROUP BY site, outcome, start_date
HAVING count(*) >= 3
