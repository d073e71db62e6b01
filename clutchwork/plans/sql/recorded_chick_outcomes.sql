-- uses: judged_visits
SELECT seq, nest, stage, visit_date, species, chick_status, is_last, total_exposure, recorded_outcome AS outcome
FROM judged_visits
WHERE stage = 'chick'
