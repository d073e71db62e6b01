-- uses: brood_statuses
SELECT nest, max_chicks, max_fledged FROM brood_statuses
