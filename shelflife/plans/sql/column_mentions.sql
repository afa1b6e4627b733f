-- uses: jobs
WITH cleaned AS (
    SELECT job_project, job_id,
           regexp_replace(query, '(?s)/\*.*?\*/|--[^\n]*|''[^'']*''|"[^"]*"', ' ', 'g') AS code,
           regexp_replace(code, '(?i)\b(from|join|into|update|table)[\s\v]+[\w.*`-]+', ' ', 'g')
               AS without_tables,
           regexp_replace(without_tables, '(?i)\bas[\s\v]+[a-z_]\w*', ' ', 'g') AS text
    FROM jobs
), chains AS (
    SELECT job_project, job_id,
           unnest(regexp_extract_all(text, '[A-Za-z_]\w*(\.[A-Za-z_]\w*)*([\s\v]*\()?')) AS chain
    FROM cleaned
)
SELECT DISTINCT job_project, job_id, split_part(chain, '.', -1) AS column_name
FROM chains
WHERE NOT ends_with(chain, '(') AND lower(column_name) NOT IN (
    'select', 'from', 'where', 'and', 'or', 'not', 'on', 'as', 'join', 'left', 'right', 'inner',
    'outer', 'full', 'cross', 'group', 'by', 'order', 'having', 'limit', 'case', 'when', 'then',
    'else', 'end', 'is', 'null', 'in', 'between', 'like', 'distinct', 'union', 'all', 'with',
    'over', 'partition', 'asc', 'desc', 'true', 'false', 'interval'
)
