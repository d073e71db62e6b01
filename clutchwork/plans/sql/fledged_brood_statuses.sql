-- uses: brood_statuses
SELECT * FROM brood_statuses WHERE final_status = 'Fledged'
