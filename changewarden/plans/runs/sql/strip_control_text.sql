-- Settings without terminal debris.
SELECT run_id, setting_no, setting,
    CASE WHEN setting = 'token' THEN '***' ELSE cleaned END AS clean_value,
    length(cleaned)::INT AS clean_length,
    cleaned <> coalesce(raw_value, '') AS changed
FROM given_settings
