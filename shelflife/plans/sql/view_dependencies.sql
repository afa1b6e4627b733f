-- uses: catalog_tables
WITH RECURSIVE tokens AS (
    SELECT *, unnest(regexp_extract_all(
        view_definition, '(?s)/\*.*?\*/|--[^\n]*|''[^'']*''|"[^"]*"|`[^`]*`'
    )) AS token
    FROM view_definitions
), direct AS (
    SELECT DISTINCT concat_ws('.', table_catalog, table_schema, table_name) AS reader,
           if(len(split(token, '.')) = 2, table_catalog || '.', '') || token[2:-2] AS source
    FROM tokens
    WHERE regexp_full_match(token, '`[^.]+(\.[^.]+){1,2}`')
), paths(view_table, source_table, depth) USING KEY (view_table, source_table) AS (
    SELECT reader, source, 1 FROM direct
    UNION ALL
    SELECT DISTINCT p.view_table, source, p.depth + 1
    FROM paths AS p
    JOIN direct ON reader = p.source_table
    ANTI JOIN recurring.paths AS known
      ON known.view_table = p.view_table AND known.source_table = source
)
SELECT *, source_table IN (SELECT full_table FROM catalog_tables) AS in_catalog FROM paths
