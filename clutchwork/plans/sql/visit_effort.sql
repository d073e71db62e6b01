-- uses: visit_intervals
SELECT
    site, year, technique,
    count(*) AS visits,
    count(DISTINCT visit_date) AS survey_days,
    count(*) FILTER (exposure > 0) AS intervals,
    median(exposure) FILTER (exposure > 0) AS median_interval,
    max(exposure) FILTER (exposure > 0) AS longest_interval
FROM visit_intervals
GROUP BY site, year, technique
