-- uses: catalog_columns
WITH members AS (
    SELECT DISTINCT folded_name,
           translate(column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS name
    FROM catalog_columns
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY folded_name) AS size FROM members
)
SELECT a.folded_name AS table_a, b.folded_name AS table_b, count(*) AS shared_columns,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized AS a JOIN sized AS b USING (name)
WHERE table_a < table_b
GROUP BY table_a, table_b, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
