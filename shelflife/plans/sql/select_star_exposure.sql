-- uses: accesses
WITH judged AS (
    SELECT *,
           regexp_replace(query, '(?s)/\*.*?\*/|--[^\n]*|''[^'']*''|"[^"]*"', ' ', 'g') AS code,
           regexp_matches(
               regexp_replace(code, '`[^`]*`', 'x', 'g'), '(?i)(,|\.|\bselect|\bdistinct)[\s\v]*\*'
           ) AS star
    FROM accesses
    WHERE access_date >= DATE '2024-04-02'
)
SELECT project_id, dataset_id, table_id, count(*) AS access_count,
       count(*) FILTER (star) AS star_accesses, max(access_date) FILTER (star) AS last_star_date
FROM judged
GROUP BY ALL
HAVING star_accesses > 0
