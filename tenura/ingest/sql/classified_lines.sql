-- Every dealer line with its unquoted fields and its outcome.
WITH records AS (
    SELECT *, regexp_replace(regexp_replace(raw_line, '^\x{FEFF}', ''), '\r$', '') AS record FROM export_lines
), parsed AS (
    SELECT
        *,
        [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM records
)
SELECT
    *,
    CASE
        WHEN record = '' OR starts_with(lower(record), 'customerid,') THEN 'skipped'
        WHEN NOT regexp_full_match(record || ',', '(("([^"]|"")*"|[^",]*),){21}') THEN 'bad_shape'
        WHEN trim(fields[1], ' ') = '' THEN 'missing_id'
        WHEN regexp_full_match(trim(fields[3], ' '), '(-?[0-9]{1,9})?')
            AND regexp_full_match(trim(fields[6], ' '), '(-?[0-9]{1,9})?')
            AND regexp_full_match(trim(fields[19], ' '), '(-?[0-9]{1,7}(\.[0-9]+)?)?')
            AND regexp_full_match(trim(fields[20], ' '), '(-?[0-9]{1,7}(\.[0-9]+)?)?') THEN 'accepted'
        ELSE 'bad_number'
    END AS outcome
FROM parsed
