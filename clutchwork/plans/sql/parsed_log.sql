-- The log with each date read, and the technique and stage that each row implies.
SELECT
    * EXCLUDE (visit_date, parts),
    visit_date AS written,
    TRY(make_date(parts[1]::INT, parts[2]::INT, parts[3]::INT)) AS visit_date,
    CASE WHEN starts_with(nest, 'I-') THEN 'inside' ELSE 'outside' END AS technique,
    CASE
        WHEN chick_status IN (
            'Live Chicks', 'Fledged', 'Failed-Predation', 'Failed-Abandoned',
            'Failed-Weather', 'Failed-Flooded', 'Failed-Unknown', 'Unknown Outcome'
        ) THEN 'chick'
        ELSE 'nest'
    END AS stage
FROM (
    SELECT
        *,
        regexp_split_to_array(
            regexp_extract(visit_date, '^(\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?)(\D|$)', 1), '[-/]'
        ) AS parts
    FROM nest_visits
)
