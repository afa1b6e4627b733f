-- Each table with each table that is built from it, and the fewest writes between them.
-- uses: lineage_edges
WITH RECURSIVE paths(origin, reached, distance) USING KEY (origin, reached) AS (
    SELECT source_table, target_table, 1 FROM lineage_edges
    UNION ALL
    SELECT DISTINCT p.origin, target_table, p.distance + 1
    FROM paths AS p
    JOIN lineage_edges ON source_table = p.reached
    ANTI JOIN recurring.paths AS known ON known.origin = p.origin AND known.reached = target_table
)
SELECT * FROM paths
