-- Pending scripts whose number a released script of another stem holds.
SELECT pending.run_id, pending.rel_path, pending.stem[:5] AS script_code,
    count(*) AS rival_count, min(rival.rel_path) AS first_rival
FROM script_facts AS pending
JOIN runs ON runs.run_id = pending.run_id
JOIN script_facts AS rival ON rival.repo_id = runs.repo_id AND rival.stem[:5] = pending.stem[:5]
WHERE NOT pending.is_rollback
    AND NOT rival.is_rollback
    AND rival.stem <> pending.stem
    AND NOT starts_with(rival.rel_path, 'src/main/resources/SQLInput/')
GROUP BY ALL
