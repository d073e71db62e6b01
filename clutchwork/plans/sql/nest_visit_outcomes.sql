-- uses: judged_visits
SELECT seq, nest, stage, visit_date, nest_status, is_last, ever_chick, outcome FROM judged_visits WHERE stage = 'nest'
