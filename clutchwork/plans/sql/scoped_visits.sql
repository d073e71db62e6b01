-- uses: parsed_log
SELECT
    seq, nest, species, site, visit_date, year(visit_date)::INT AS year, dayofyear(visit_date)::INT AS julian_day,
    technique, stage, nest_status, chick_status, n_15day, n_fledge_age
FROM parsed_log
WHERE year(visit_date) >= 2010 AND site IN (SELECT site FROM study_sites)
