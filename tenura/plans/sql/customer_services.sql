-- Each row of the dimension, numbered, once for every service.
SELECT
    * EXCLUDE (flag, held),
    substr(flag, 5) AS service_name,
    CAST(if(flag = 'has_multiple_lines', held, held IS TRUE) AS INT) AS has_service
FROM (SELECT *, row_number() OVER () AS customer_no FROM ${dim_customers})
UNPIVOT INCLUDE NULLS (held FOR flag IN (COLUMNS('^has_(phone|multiple|internet|online|device|tech|streaming)')))
