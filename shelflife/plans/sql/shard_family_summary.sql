-- uses: catalog_tables
WITH shards AS (
    SELECT *, table_id[:-10] AS family, try_strptime(right(table_id, 8), '%Y%m%d')::DATE AS made_for
    FROM catalog_tables
    WHERE regexp_matches(table_id, '_[0-9]{8}$') AND year(made_for) BETWEEN 1900 AND 2999
), spaced AS (
    SELECT *, made_for - 1
              - lag(made_for) OVER (PARTITION BY project_id, dataset_id, family ORDER BY made_for)
              AS gap
    FROM shards
)
SELECT project_id, dataset_id, family, count(*) AS shard_count,
       min(made_for) AS first_shard, max(made_for) AS last_shard,
       (last_shard - first_shard + 1 - shard_count)::INT AS missing_days,
       coalesce(max(gap), 0)::INT AS longest_gap, coalesce(sum(cost), 0) AS monthly_cost,
       count(*) FILTER (made_for < DATE '2024-01-03') AS expired_shards,
       coalesce(sum(cost) FILTER (made_for < DATE '2024-01-03'), 0) AS expired_monthly_cost
FROM spaced
GROUP BY project_id, dataset_id, family
