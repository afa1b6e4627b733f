-- uses: access_spells
WITH grid AS (
    SELECT project_id, unnest((
        SELECT generate_series(min(access_date), max(access_date), INTERVAL 1 DAY)
        FROM access_spells
    ))::DATE AS report_date
    FROM (SELECT DISTINCT project_id FROM access_spells)
), aged AS (
    SELECT project_id, report_date, min(report_date - access_date) AS age
    FROM grid JOIN access_spells USING (project_id)
    WHERE access_date <= report_date
    GROUP BY project_id, report_date, dataset_id, table_id
)
SELECT project_id, report_date, count(*) FILTER (age < 1) AS tables_1d,
       count(*) FILTER (age < 30) AS tables_30d, count(*) FILTER (age < 90) AS tables_90d
FROM grid LEFT JOIN aged USING (project_id, report_date)
GROUP BY ALL
