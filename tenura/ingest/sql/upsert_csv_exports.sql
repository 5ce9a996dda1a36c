WITH winners AS (
    SELECT records.* EXCLUDE (file_name)
    FROM ${load_csv_exports} AS records JOIN export_lines USING (line_id)
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY landed_at DESC, line_id DESC) = 1
)
SELECT *, 'kept' AS merge_action FROM subscribers ANTI JOIN winners USING (customerid)
UNION ALL BY NAME
SELECT *, if(customerid IN (SELECT customerid FROM subscribers), 'updated', 'inserted') AS merge_action FROM winners
