SELECT * REPLACE (
    nullif(nullif(trim(stage, ' ' || chr(9)), ''), 'NA') AS stage,
    nullif(nullif(trim(nest, ' ' || chr(9)), ''), 'NA') AS nest,
    nullif(nullif(trim(species, ' ' || chr(9)), ''), 'NA') AS species,
    nullif(nullif(trim(site, ' ' || chr(9)), ''), 'NA') AS site,
    nullif(nullif(trim(technique, ' ' || chr(9)), ''), 'NA') AS technique
)
FROM exposure_archive
