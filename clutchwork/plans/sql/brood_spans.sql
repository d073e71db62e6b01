-- uses: brood_statuses
SELECT nest, first_date, last_date, julian_day, exposure FROM brood_statuses
