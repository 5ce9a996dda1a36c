-- The staged columns for the rows of `accounts`, after any columns of its own.
WITH folded AS (
    SELECT
        * EXCLUDE (
            gender, partner, dependents, phoneservice, multiplelines, internetservice, onlinesecurity,
            onlinebackup, deviceprotection, techsupport, streamingtv, streamingmovies, contract,
            paperlessbilling, paymentmethod, churn
        ),
        lower(trim(COLUMNS([
            'gender', 'partner', 'dependents', 'phoneservice', 'multiplelines', 'internetservice', 'onlinesecurity',
            'onlinebackup', 'deviceprotection', 'techsupport', 'streamingtv', 'streamingmovies', 'contract',
            'paperlessbilling', 'paymentmethod', 'churn'
        ]), ' '))
    FROM accounts
)
SELECT
    * EXCLUDE (
        customerid, gender, seniorcitizen, partner, dependents, tenure, phoneservice, multiplelines,
        internetservice, onlinesecurity, onlinebackup, deviceprotection, techsupport, streamingtv,
        streamingmovies, contract, paperlessbilling, paymentmethod, monthlycharges, totalcharges, churn
    ),
    customerid AS customer_id,
    gender,
    seniorcitizen AS is_senior_citizen,
    partner IS NOT DISTINCT FROM 'yes' AS has_partner,
    dependents IS NOT DISTINCT FROM 'yes' AS has_dependents,
    tenure AS tenure_months,
    contract AS contract_type,
    paperlessbilling IS NOT DISTINCT FROM 'yes' AS is_paperless_billing,
    paymentmethod AS payment_method,
    CAST(if(isfinite(monthlycharges), CAST(monthlycharges AS VARCHAR), NULL) AS decimal(10,2)) AS monthly_charges,
    CAST(nullif(trim(totalcharges, ' '), '') AS decimal(10,2)) AS total_charges,
    phoneservice IS NOT DISTINCT FROM 'yes' AS has_phone_service,
    if(multiplelines IN ('yes', 'no'), multiplelines = 'yes', NULL) AS has_multiple_lines,
    nullif(internetservice, 'no') AS internet_service_type,
    internetservice IS DISTINCT FROM 'no' AS has_internet_service,
    if(has_internet_service, onlinesecurity IS NOT DISTINCT FROM 'yes', NULL) AS has_online_security,
    if(has_internet_service, onlinebackup IS NOT DISTINCT FROM 'yes', NULL) AS has_online_backup,
    if(has_internet_service, deviceprotection IS NOT DISTINCT FROM 'yes', NULL) AS has_device_protection,
    if(has_internet_service, techsupport IS NOT DISTINCT FROM 'yes', NULL) AS has_tech_support,
    if(has_internet_service, streamingtv IS NOT DISTINCT FROM 'yes', NULL) AS has_streaming_tv,
    if(has_internet_service, streamingmovies IS NOT DISTINCT FROM 'yes', NULL) AS has_streaming_movies,
    churn IS NOT DISTINCT FROM 'yes' AS has_churned
FROM folded
