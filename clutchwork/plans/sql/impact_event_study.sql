-- uses: predation_gaps
SELECT
    treatment, year - start_year AS relative_year, count(*) AS sites, avg(gap) AS mean_gap,
    stddev_samp(gap) / sqrt(count(*)) AS std_error
FROM predation_gaps
GROUP BY treatment, relative_year
