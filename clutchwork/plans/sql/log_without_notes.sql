SELECT * EXCLUDE (notes) FROM nest_visits
