WITH dimension AS MATERIALIZED (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM ${dim_customers}),
cells AS (FROM dimension UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))),
known AS (SELECT column_name, column_type NOT IN ('VARCHAR', 'BOOLEAN') AS is_number FROM (DESCRIBE ${dim_customers})),
valid AS (
    SELECT check_rules.*
    FROM check_rules JOIN known USING (column_name)
    WHERE (kind IN ('unique', 'not_null', 'accepted_values') OR kind = 'accepted_range' AND is_number)
        AND (scope_column IS NULL OR scope_column IN (SELECT column_name FROM known))
), seen AS (
    SELECT rule_id, checked.text, count(*) AS n
    FROM valid
    JOIN cells AS checked ON checked.column_name = valid.column_name
    LEFT JOIN cells AS scope ON scope.row_no = checked.row_no AND scope.column_name = scope_column
    WHERE scope_column IS NULL OR scope.text = scope_value
    GROUP BY ALL
), counted AS (
    SELECT
        rule_id,
        CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_in_scope,
        CAST(coalesce(sum(CASE
            WHEN text IS NULL THEN if(kind = 'not_null', n, 0)
            WHEN kind = 'unique' THEN if(n > 1, 1, 0)
            WHEN kind = 'accepted_values' THEN if(list_contains(accepted, text), 0, 1)
            WHEN kind = 'accepted_range'
                THEN if(try_cast(text AS decimal(20,2)) NOT BETWEEN min_value AND max_value, n, 0)
        END), 0) AS BIGINT) AS failures
    FROM valid LEFT JOIN seen USING (rule_id)
    GROUP BY rule_id
)
SELECT
    rule_id,
    rows_in_scope,
    failures,
    if(failures IS NULL, 'invalid', if(failures = 0, 'pass', if(severity = 'warn', 'warn', 'error'))) AS status
FROM check_rules LEFT JOIN counted USING (rule_id)
