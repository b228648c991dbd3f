-- Each setting that a run was given, raw and cleaned.
SELECT run_id, setting_no, given.setting, given.layer, given.raw_value,
    regexp_replace(
        CASE
            WHEN given.setting = 'token' THEN coalesce(given.raw_value, '')
            ELSE regexp_replace(
                coalesce(given.raw_value, ''), '\x1b(?:\[[0-9;]*[A-Za-z]|O[A-Za-z]|[^\[\x1b])', '', 'g'
            )
        END,
        '^[\x00-\x1f\x7f\x85\p{Z}]+|[\x00-\x1f\x7f\x85\p{Z}]+$', '', 'g'
    ) AS cleaned
FROM (
    SELECT run_id, generate_subscripts(settings, 1)::INT AS setting_no, unnest(settings) AS given
    FROM runs
)
