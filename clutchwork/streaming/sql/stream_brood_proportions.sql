-- uses: brood_proportions
SELECT * FROM brood_proportions
