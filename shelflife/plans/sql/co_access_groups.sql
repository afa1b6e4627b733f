-- uses: accesses, co_accessed_tables
WITH RECURSIVE links AS (
    SELECT unnest([table_a, table_b]) AS a, unnest([table_b, table_a]) AS b
    FROM co_accessed_tables
    WHERE shared_jobs * 10 >= jobs_a + jobs_b - shared_jobs
), members AS (
    SELECT full_table AS member, max(access_date) AS accessed_on FROM accesses GROUP BY ALL
), connected(full_table, member) AS (
    SELECT member, member FROM members
    UNION
    SELECT full_table, b FROM connected JOIN links ON member = a
)
SELECT full_table, min(member) AS group_table, count(*) AS group_size,
       max(accessed_on) AS group_last_access
FROM connected JOIN members USING (member)
GROUP BY full_table
