-- uses: sized_unused_tables
SELECT ['dataset', 'project', NULL, 'all'][grouping(project_id, dataset_id) + 1] AS level,
       project_id, dataset_id, coalesce(u.severity_groups, 'any') AS severity_groups,
       count(*) AS table_count, coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes,
       coalesce(sum(annual_cost), 0) AS annual_cost,
       coalesce(sum(size_bytes), 0) / 1e9 * 0.02 * 12 AS exact_annual_cost
FROM sized_unused_tables AS u
GROUP BY ROLLUP (project_id, dataset_id), ROLLUP (u.severity_groups)
HAVING count(*) > 0
