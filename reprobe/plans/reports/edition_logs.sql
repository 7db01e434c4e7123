-- The merged log as each edition but the final one sees it.
-- uses: checked_rows[inspections = late_uploads]
WITH editions AS (
    SELECT unnest([DATE '2025-07-06', DATE '2025-07-20', DATE '2025-08-03']) AS edition
), winners AS (
    SELECT * EXCLUDE (run_time, seconds, reason, received_at, upload_id)
    FROM editions JOIN checked_rows_of_late_uploads ON received_at::DATE <= edition
    WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY edition, p_n, testcode, insp_dt, bcr_ip, jig
        ORDER BY received_at DESC, upload_id DESC
    ) = 1
)
FROM (FROM editions JOIN inspections ON dt <= strftime(edition, '%Y%m%d')::INT) AS filed
ANTI JOIN winners AS sent
    ON filed.edition = sent.edition AND filed.p_n = sent.p_n AND filed.insp_dt = sent.insp_dt
    AND filed.testcode IS NOT DISTINCT FROM sent.testcode
    AND filed.bcr_ip IS NOT DISTINCT FROM sent.bcr_ip AND filed.jig IS NOT DISTINCT FROM sent.jig
UNION ALL BY NAME
FROM winners
