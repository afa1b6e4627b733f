-- uses: access_spells
WITH lengths AS (
    SELECT (least(next_date, DATE '2024-07-01') - access_date)::INT AS idle_days,
           count(*) AS spells, count(*) FILTER (next_date < DATE '2024-07-01') AS reused
    FROM access_spells
    WHERE access_date < DATE '2024-07-01'
    GROUP BY ALL
), risks AS (
    SELECT *, (SELECT sum(spells) FROM lengths WHERE idle_days >= l.idle_days)::BIGINT AS at_risk
    FROM lengths AS l
)
SELECT idle_days, at_risk, reused, spells - reused AS still_open,
       (SELECT product(1 - reused / at_risk) FROM risks WHERE idle_days <= r.idle_days) AS survival
FROM risks AS r
