-- uses: judged_visits
SELECT seq, nest, stage, visit_date, ever_chick FROM judged_visits
