-- uses: visit_climate
SELECT seq, site, year, coalesce(nullif(COLUMNS(* EXCLUDE (seq, site, year)), 'NaN'::DOUBLE), 0)
FROM visit_climate
