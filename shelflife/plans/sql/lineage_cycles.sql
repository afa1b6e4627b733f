-- uses: lineage_edges, lineage_paths
WITH members AS (
    SELECT a.origin AS full_table, min(a.reached) AS group_table, count(*) AS group_size
    FROM lineage_paths AS a JOIN lineage_paths AS b ON a.origin = b.reached AND a.reached = b.origin
    GROUP BY ALL
), summaries AS (
    SELECT s.group_table, max(last_date) FILTER (s.group_table = t.group_table) AS last_date,
           bool_or(s.group_table IS DISTINCT FROM t.group_table) AS feeds_outside
    FROM lineage_edges
    JOIN members AS s ON s.full_table = source_table
    LEFT JOIN members AS t ON t.full_table = target_table
    GROUP BY s.group_table
)
SELECT * FROM members JOIN summaries USING (group_table)
