-- uses: parsed_log
WITH verdicts AS (
    SELECT
        seq,
        unnest([
            CASE WHEN coalesce(replace(nest, ' ', ''), '') = '' THEN 'no_nest' END,
            CASE WHEN coalesce(replace(site, ' ', ''), '') = '' THEN 'no_site' END,
            CASE WHEN visit_date IS NULL THEN 'bad_date' END,
            CASE
                WHEN list_bool_or(
                    [t LIKE ' %' OR t LIKE '% ' FOR t IN [nest, species, site, nest_status, chick_status]]
                ) THEN 'padded_text'
            END,
            CASE WHEN chick_status <> '' AND stage = 'nest' THEN 'unrecognised_chick_status' END,
            CASE WHEN least(n_15day, n_fledge_age) < 0 THEN 'negative_count' END
        ]) AS problem,
        nest,
        site
    FROM parsed_log
)
SELECT * FROM verdicts WHERE problem IS NOT NULL
