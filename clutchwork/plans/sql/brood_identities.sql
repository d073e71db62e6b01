-- uses: brood_statuses
SELECT nest, species, site, technique, last_status FROM brood_statuses
