-- uses: sized_unused_tables
SELECT * EXCLUDE (size_bytes) REPLACE (round(size_bytes / 1e9 * 0.95 * 0.02) * 12 AS annual_cost)
FROM sized_unused_tables
