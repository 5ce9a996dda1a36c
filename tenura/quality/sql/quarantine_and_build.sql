WITH marked AS (
    SELECT
        *,
        isfinite(monthlycharges) AND try_cast(monthlycharges::VARCHAR AS decimal(10,2)) IS NULL AS bad_charge,
        trim(totalcharges, ' ') <> '' AND try_cast(totalcharges AS decimal(10,2)) IS NULL AS bad_total
    FROM subscribers
), accounts AS (
    SELECT * REPLACE (
        if(bad_charge, NULL, monthlycharges) AS monthlycharges, if(bad_total, NULL, totalcharges) AS totalcharges
    )
    FROM marked
), customers AS ${cleaned_accounts}
SELECT
    * EXCLUDE (bad_charge, bad_total, faults),
    array_to_string(list_sort(faults || [
        if(bad_charge, 'monthly_charges:malformed', NULL),
        if(bad_total, 'total_charges:malformed', NULL),
        if(count(customer_id) OVER (PARTITION BY customer_id) > 1, 'customer_id:unique', NULL)
    ]), ',') AS failed_checks
FROM ${account_faults}
QUALIFY failed_checks <> ''
