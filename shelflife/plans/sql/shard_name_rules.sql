-- uses: job_references
WITH logged AS (SELECT table_id FROM job_references WHERE table_id IS NOT NULL),
listed AS (SELECT table_name FROM warehouse_columns)
SELECT table_id, replace(regexp_replace(table_id, '(?s)_[0-9].*', ''), '_*', '') AS log_form,
       regexp_replace(table_id, '_[0-9]{8}', '', 'g') AS catalog_form,
       log_form = catalog_form AS forms_agree,
       table_id IN (FROM logged) AS in_log, table_id IN (FROM listed) AS in_catalog
FROM (FROM logged UNION FROM listed)
