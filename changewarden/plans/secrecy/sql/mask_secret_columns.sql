-- The configuration of each run with its secrets masked.
SELECT run_id, coalesce(setting_no, 0) AS setting_no, setting, layer,
    CASE setting
        WHEN 'token' THEN '***'
        WHEN 'repo_url' THEN regexp_replace(raw_value, '://[^@]*@', '://<redacted>@')
        ELSE raw_value
    END AS shown_value,
    db_user, '***' AS db_password, '***' AS deploy_password
FROM runs LEFT JOIN given_settings USING (run_id)
