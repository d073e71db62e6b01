WITH winners AS (
    SELECT *
    FROM visit_changes
    WHERE op IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT *, false AS changed FROM nest_visits WHERE seq NOT IN (SELECT seq FROM winners)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, op), true FROM winners WHERE op <> 'delete'
