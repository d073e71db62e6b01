-- uses: loss_causes
WITH entries AS (
    SELECT unnest(['nest_status', 'chick_status']) AS field, status, true AS listed, mark FROM loss_causes
    UNION ALL SELECT 'chick_status', 'Fledged', true, 's'
    UNION ALL SELECT 'chick_status', 'Live Chicks', true, NULL
    UNION ALL SELECT 'nest_status', nest_status, false, NULL FROM nest_visits
    UNION ALL SELECT 'chick_status', chick_status, false, NULL FROM nest_visits
)
SELECT field, status, bool_or(listed) AS recognised, max(mark) AS indicator, count(*) FILTER (NOT listed) AS visits
FROM entries
GROUP BY field, status
