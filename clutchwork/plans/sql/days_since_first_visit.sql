-- uses: judged_visits
SELECT seq, nest, stage, visit_date, total_exposure FROM judged_visits
