-- The rows of all five study tables.
-- uses: nest_exposure, chick_exposure, clean_nest_exposure, clean_chick_exposure, brood_proportions
SELECT 'nest_exposure' AS table_name, site, nest, exposure, year FROM nest_exposure
UNION ALL SELECT 'chick_exposure', site, nest, exposure, year FROM chick_exposure
UNION ALL SELECT 'clean_nest_exposure', site, nest, exposure, year FROM clean_nest_exposure
UNION ALL SELECT 'clean_chick_exposure', site, nest, exposure, year FROM clean_chick_exposure
UNION ALL SELECT 'brood_proportions', site, nest, exposure, year FROM brood_proportions
