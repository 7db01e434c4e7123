-- uses: winning_uploads
SELECT sent.p_n, sent.testcode, sent.insp_dt, sent.bcr_ip, sent.jig, upload_id, sent.result, versions,
    CASE WHEN count(filed.p_n) = 0 THEN 'new'
        WHEN bool_or([filed.result, filed.failitem, filed.error_code, filed.test_time]
            IS NOT DISTINCT FROM [sent.result, sent.failitem, sent.error_code, sent.test_time])
        THEN 'resend'
        ELSE 'correction' END AS kind
FROM winning_uploads AS sent LEFT JOIN inspections AS filed
    ON filed.p_n = sent.p_n AND filed.insp_dt = sent.insp_dt
    AND filed.testcode IS NOT DISTINCT FROM sent.testcode
    AND filed.bcr_ip IS NOT DISTINCT FROM sent.bcr_ip AND filed.jig IS NOT DISTINCT FROM sent.jig
GROUP BY ALL
