WITH unlisted AS (
    SELECT site, count(*) AS visits
    FROM nest_visits
    WHERE site IS NOT NULL AND site NOT IN (SELECT site FROM study_sites)
    GROUP BY site
),
folded AS (
    SELECT site, lower(trim(site, ' ')) AS name FROM (SELECT site FROM unlisted UNION SELECT site FROM study_sites)
),
shortened AS (
    -- Each name without its letter at each place. The built-in edit distance counts bytes, not letters.
    SELECT site, place, left(name, place - 1) || substr(name, place + 1) AS rest
    FROM (SELECT *, unnest(generate_series(1, length(name))) AS place FROM folded)
),
near AS (
    SELECT x.site, y.site AS suggested_site, 0 AS distance FROM folded AS x JOIN folded AS y USING (name)
    UNION ALL SELECT x.site, y.site, 1 FROM shortened AS x JOIN shortened AS y USING (place, rest)
    UNION ALL SELECT x.site, y.site, 1 FROM shortened AS x JOIN folded AS y ON x.rest = y.name
    UNION ALL SELECT x.site, y.site, 1 FROM folded AS x JOIN shortened AS y ON x.name = y.rest
)
SELECT site, visits, suggested_site, distance
FROM unlisted LEFT JOIN (SELECT * FROM near WHERE suggested_site IN (SELECT site FROM study_sites)) USING (site)
QUALIFY row_number() OVER (PARTITION BY site ORDER BY distance, suggested_site) = 1
