-- Each staged row once for every check that it breaks by itself.
WITH customers AS ${stg_customers}
SELECT * EXCLUDE (fault), split_part(fault, ':', 1) AS column_name, split_part(fault, ':', 2) AS check_name
FROM (SELECT * EXCLUDE (faults), unnest(faults) AS fault FROM ${account_faults})
