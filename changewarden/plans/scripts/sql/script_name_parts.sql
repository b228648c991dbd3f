-- The parts of each pending script's name.
SELECT run_id, rel_path,
    nullif(upper(name.series), '') AS series,
    nullif(name.number, '')::INT AS script_no,
    nullif(upper(name.type), '') AS script_type,
    nullif(name.description, '') AS description,
    is_rollback,
    coalesce(script_type IN (
        'TA', 'SP', 'FN', 'PA', 'IX', 'SE', 'TS', 'PK', 'FK', 'TY', 'DML', 'GRT', 'USR', 'TBS',
        'INS', 'DEL', 'UPD'
    ), false) AS conforms
FROM script_facts
WHERE run_id IS NOT NULL
