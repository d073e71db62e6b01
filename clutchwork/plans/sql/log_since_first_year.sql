-- uses: parsed_log
SELECT seq, nest, species, site, visit_date, nest_status, chick_status, n_15day, n_fledge_age
FROM parsed_log
WHERE year(visit_date) >= 2010
