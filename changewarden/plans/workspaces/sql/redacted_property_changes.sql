-- The overridden properties before and after, without passwords.
WITH changes AS (
    SELECT run_id, key,
        [
            CASE
                WHEN key = 'password' THEN '[REDACTED]'
                ELSE list_reduce(
                    [value] || [p FOR p IN [deploy_password, db_password] IF strlen(p) >= 8],
                    lambda text, password: replace(text, password, '[REDACTED]')
                )
            END
            FOR value IN [original, override]
        ] AS shown
    FROM property_overrides
)
SELECT run_id, key AS prop_key, shown[1] AS old_value, shown[2] AS new_value FROM changes
