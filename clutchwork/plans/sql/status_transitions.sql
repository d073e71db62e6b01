-- uses: judged_visits
WITH moves AS (
    SELECT
        lag(stage) OVER w AS from_stage, lag(status) OVER w AS from_status, stage AS to_stage, status AS to_status,
        visit_date - lag(visit_date) OVER w AS days
    FROM judged_visits
    WINDOW w AS (PARTITION BY nest ORDER BY visit_date, seq)
)
SELECT
    from_stage, from_status, to_stage, to_status, count(*) AS transitions, avg(days) AS mean_days,
    count(*) / sum(count(*)) OVER (PARTITION BY from_stage, from_status) AS share
FROM moves
WHERE from_stage IS NOT NULL
GROUP BY from_stage, from_status, to_stage, to_status
