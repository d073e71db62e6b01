-- uses: judged_visits
SELECT
    seq, nest, stage, species, site, year, technique, visit_date, julian_day, exposure, total_exposure,
    is_last, ever_chick, outcome, outcome NOT IN ('hatch', 'success', 'censored') AS failed
FROM judged_visits
