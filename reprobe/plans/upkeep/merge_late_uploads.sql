-- uses: winning_uploads
SELECT filed.*, NULL::BIGINT AS upload_id
FROM inspections AS filed ANTI JOIN winning_uploads AS sent
    ON filed.p_n = sent.p_n AND filed.insp_dt = sent.insp_dt
    AND filed.testcode IS NOT DISTINCT FROM sent.testcode
    AND filed.bcr_ip IS NOT DISTINCT FROM sent.bcr_ip AND filed.jig IS NOT DISTINCT FROM sent.jig
UNION ALL BY NAME
SELECT * EXCLUDE (received_at, versions) FROM winning_uploads
