WITH declared AS (SELECT column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE subscribers)),
frequencies AS (
    SELECT column_name, text, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (monthlycharges + 0 AS monthlycharges) FROM subscribers))
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT
    column_name,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows,
    CAST(coalesce(sum(n) FILTER (text IS NULL), 0) AS BIGINT) AS null_rows,
    count(text) AS distinct_values,
    if(is_text, CAST(coalesce(sum(n) FILTER (trim(text, ' ') = ''), 0) AS BIGINT), NULL) AS blank_rows,
    if(is_text, count(DISTINCT lower(trim(text, ' '))), NULL) AS distinct_normalised,
    if(is_text, CAST(max(length(text)) AS INT), NULL) AS max_length,
    if(is_text, any_value(text ORDER BY n DESC, text), NULL) AS top_value,
    if(is_text, NULL, min(nullif(try_cast(text AS DOUBLE), 'nan'))) AS min_value,
    if(is_text, NULL, max(nullif(try_cast(text AS DOUBLE), 'nan'))) AS max_value
FROM declared LEFT JOIN frequencies USING (column_name)
GROUP BY column_name, is_text
