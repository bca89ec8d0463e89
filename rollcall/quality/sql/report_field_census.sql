-- Every value of every JSON object, found by walking down from the root.
WITH RECURSIVE lines AS (FROM report_lines),
nodes(line_id, file_name, path, node) AS (
    SELECT line_id, file_name, NULL::VARCHAR, j FROM {{timed_objects}} WHERE j IS NOT NULL
    UNION ALL
    SELECT line_id, file_name,
           if(json_type(node) = 'ARRAY', nodes.path || '[]', concat_ws('.', nodes.path, child.key)),
           child.value
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT path,
       CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(coalesce(json_type(node), 'NULL')) END AS json_type,
       count(*) AS n_values, count(DISTINCT line_id) AS n_lines,
       min(file_name) AS first_file, max(file_name) AS last_file
FROM nodes
WHERE path IS NOT NULL
GROUP BY ALL
