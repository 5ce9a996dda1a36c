WITH months AS (
    SELECT *, coalesce(total_charges, if(tenure_months = 0, 0, NULL)) AS total FROM ${monthly_dim_customers}
), pairs AS (
    SELECT
        later.snapshot_month,
        later.customer_id,
        CAST(later.tenure_months AS BIGINT) - earlier.tenure_months AS months_billed,
        CAST(later.total - earlier.total AS decimal(12,2)) AS billed,
        months_billed >= 0 AND billed + later.monthly_charges + earlier.monthly_charges IS NOT NULL AS verifiable,
        months_billed * CAST(earlier.monthly_charges AS decimal(22,2)) AS at_earlier_charge,
        months_billed * CAST(later.monthly_charges AS decimal(22,2)) AS at_later_charge,
        CAST(if(verifiable, least(at_earlier_charge, at_later_charge), NULL) AS decimal(22,2)) AS expected_low,
        CAST(if(verifiable, greatest(at_earlier_charge, at_later_charge), NULL) AS decimal(22,2)) AS expected_high
    FROM months AS later
    JOIN months AS earlier
        ON earlier.customer_id = later.customer_id AND earlier.snapshot_month + INTERVAL 1 MONTH = later.snapshot_month
)
SELECT
    * EXCLUDE (verifiable, at_earlier_charge, at_later_charge),
    if(verifiable, if(billed < expected_low, 'under_billed', 'over_billed'), 'unverifiable') AS finding,
    CAST(billed - if(finding = 'under_billed', expected_low, expected_high) AS decimal(22,2)) AS gap
FROM pairs
WHERE (billed BETWEEN expected_low AND expected_high) IS NOT TRUE
