-- One row for each `<column>:<check>` count in the map `failures` of the rows of `counts`.
SELECT
    model_name,
    split_part(entry.key, ':', 1) AS column_name,
    split_part(entry.key, ':', 2) AS check_name,
    CAST(entry.value AS BIGINT) AS failures,
    entry.value = 0 AS passed
FROM (SELECT model_name, unnest(map_entries(failures)) AS entry FROM counts)
