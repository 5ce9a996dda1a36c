SELECT
    file_name,
    min(landed_at) AS landed_at,
    count(*) AS total_lines,
    count(*) FILTER (outcome = 'skipped') AS skipped,
    count(*) FILTER (outcome = 'accepted') AS accepted,
    count(*) FILTER (outcome = 'bad_shape') AS bad_shape,
    count(*) FILTER (outcome = 'missing_id') AS missing_id,
    count(*) FILTER (outcome = 'bad_number') AS bad_number,
    min(line_no) FILTER (outcome NOT IN ('skipped', 'accepted')) AS first_bad_line_no
FROM ${classified_lines}
GROUP BY file_name
