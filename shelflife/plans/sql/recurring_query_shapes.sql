-- uses: jobs
WITH pieces AS (
    SELECT user_email, start_time::DATE AS ran_on,
           regexp_extract_all(query, '(?s)/\*.*?\*/|--[^\n]*|''[^'']*''|"[^"]*"|[^-/''"]+|.')
               AS parts
    FROM jobs
    WHERE query IS NOT NULL AND start_time IS NOT NULL
), shaped AS (
    SELECT *,
           coalesce(array_to_string([
               CASE WHEN p[:2] IN ('/*', '--') THEN ' '
                    WHEN p[1] IN ('''', '"') AND len(p) > 1 THEN '?'
                    ELSE regexp_replace(p, '[0-9]+', '?', 'g') END
               FOR p IN parts
           ], ''), '') AS masked,
           translate(masked, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           trim(regexp_replace(lowered, '[\s\v]+', ' ', 'g'), ' ') AS spaced
    FROM pieces
)
SELECT regexp_replace(spaced, '\?( *, *\?)+', '?', 'g') AS shape, count(*) AS job_count,
       count(DISTINCT ran_on) AS active_days, count(DISTINCT user_email) AS user_count,
       min(ran_on) AS first_date, max(ran_on) AS last_date
FROM shaped
GROUP BY shape
HAVING active_days >= 3
