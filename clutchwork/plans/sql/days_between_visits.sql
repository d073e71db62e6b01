-- uses: judged_visits
SELECT seq, nest, stage, visit_date, exposure FROM judged_visits
