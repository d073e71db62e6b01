-- uses: brood_proportions
SELECT * REPLACE (
    nullif(nullif(trim(nest, ' ' || chr(9)), ''), 'NA') AS nest,
    nullif(nullif(trim(species, ' ' || chr(9)), ''), 'NA') AS species,
    nullif(nullif(trim(site, ' ' || chr(9)), ''), 'NA') AS site
)
FROM brood_proportions
