-- uses: parsed_log
SELECT seq, written, visit_date, year(visit_date)::INT AS year, dayofyear(visit_date)::INT AS julian_day FROM parsed_log
