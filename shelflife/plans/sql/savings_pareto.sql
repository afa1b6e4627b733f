-- uses: sized_unused_tables
SELECT project_id, dataset_id, table_id, row_number() OVER w AS size_rank, size_bytes,
       (sum(size_bytes) OVER w)::BIGINT AS running_bytes,
       running_bytes / 1e9 * 0.02 * 12 AS running_annual_cost,
       running_bytes / sum(size_bytes) OVER () AS running_share,
       (running_bytes - size_bytes)::HUGEINT * 5 < 4 * sum(size_bytes) OVER () AS in_first_80
FROM sized_unused_tables
WHERE size_bytes > 0
WINDOW w AS (ORDER BY size_bytes DESC, project_id, dataset_id, table_id)
