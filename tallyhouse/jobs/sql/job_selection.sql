WITH parts AS (SELECT *, string_split(selection, ' - ') AS parts FROM job_schedules),
written AS (
    SELECT job_id, project_id, unnest(string_split(parts[1], ' or ')) AS term, true AS adds
    FROM parts
    UNION ALL SELECT job_id, project_id, unnest(parts[2:]), false FROM parts
),
terms AS (
    SELECT * FROM written
    QUALIFY bool_and(regexp_full_match(term, '\+?key:"[\w/]+"|tag:(materialization=)?[\w/]+'))
        OVER (PARTITION BY job_id)
),
matches AS (
    SELECT job_id, dataset_id, adds, term
    FROM terms JOIN dataset_catalog USING (project_id)
    WHERE CASE
        WHEN contains(term, '"') THEN dataset_key = split_part(term, '"', 2)
        WHEN contains(term, '=')
            THEN resource_type = 'model' AND ifnull(materialized, 'view') = split_part(term, '=', 2)
        ELSE list_contains(tags, term[5:])
    END
),
named AS (
    SELECT job_id, dataset_id, adds FROM matches
    UNION ALL
    SELECT job_id, upstream_id, adds
    FROM matches JOIN $upstream_lineage USING (dataset_id)
    WHERE starts_with(term, '+')
)
SELECT job_id, dataset_id, dataset_key
FROM (
    SELECT job_id, dataset_id FROM named WHERE adds
    EXCEPT SELECT job_id, dataset_id FROM named WHERE NOT adds
) JOIN dataset_catalog USING (dataset_id)
