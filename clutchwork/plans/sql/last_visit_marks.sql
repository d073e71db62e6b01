-- uses: judged_visits
SELECT seq, nest, stage, visit_date, is_last FROM judged_visits
