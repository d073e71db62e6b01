-- uses: parsed_log, stage_outcomes
SELECT
    year(visit_date)::INT AS year,
    CASE
        WHEN visit_date IS NULL THEN 'no_date'
        WHEN year(visit_date) < 2010 THEN 'before_2010'
        WHEN v.site IS NULL OR v.site NOT IN (SELECT site FROM study_sites) THEN 'unlisted_site'
        WHEN outcome = 'censored' THEN 'censored'
        ELSE 'kept'
    END AS bucket,
    count(*) AS visits,
    count(DISTINCT [v.nest]) AS nests
FROM parsed_log AS v
LEFT JOIN stage_outcomes AS o ON v.nest IS NOT DISTINCT FROM o.nest AND v.stage = o.stage
GROUP BY 1, 2
