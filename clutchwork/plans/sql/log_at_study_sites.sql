SELECT * EXCLUDE (notes) FROM nest_visits WHERE site IN (SELECT site FROM study_sites)
