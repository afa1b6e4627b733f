-- uses: accesses, lineage_paths
SELECT origin AS source_table, count(*) FILTER (distance = 1) AS direct_tables,
       count(*) AS downstream_tables, count(full_table) AS live_tables,
       max(distance) AS max_distance
FROM lineage_paths
LEFT JOIN (SELECT DISTINCT full_table FROM accesses WHERE access_date >= DATE '2024-04-02')
  ON full_table = reached
WHERE reached <> origin
GROUP BY origin
