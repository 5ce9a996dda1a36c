SELECT
    line_id, file_name,
    f[1] AS customerid, f[2] AS gender, try_cast(f[3] AS INT) AS seniorcitizen, f[4] AS partner, f[5] AS dependents,
    try_cast(f[6] AS INT) AS tenure, f[7] AS phoneservice, f[8] AS multiplelines, f[9] AS internetservice,
    f[10] AS onlinesecurity, f[11] AS onlinebackup, f[12] AS deviceprotection, f[13] AS techsupport,
    f[14] AS streamingtv, f[15] AS streamingmovies, f[16] AS contract, f[17] AS paperlessbilling,
    f[18] AS paymentmethod, try_cast(f[19] AS DOUBLE) AS monthlycharges, f[20] AS totalcharges, f[21] AS churn
FROM (SELECT *, [nullif(field, '') FOR field IN fields] AS f FROM ${classified_lines} WHERE outcome = 'accepted')
