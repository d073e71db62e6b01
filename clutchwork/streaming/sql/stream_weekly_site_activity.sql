-- uses: judged_visits
SELECT
    site,
    date_trunc('week', visit_date)::DATE AS week_start,
    count(*) AS visits,
    count(*) FILTER (stage = 'chick') AS chick_visits,
    count(*) FILTER (starts_with(status, 'Failed-')) AS loss_reports,
    count(*) FILTER (status = 'Failed-Predation') AS predation_reports
FROM judged_visits
GROUP BY site, week_start
