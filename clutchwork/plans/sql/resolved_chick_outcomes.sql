-- uses: judged_visits
SELECT seq, nest, stage, visit_date, species, chick_status, is_last, total_exposure, outcome, recorded_outcome
FROM judged_visits
WHERE stage = 'chick'
