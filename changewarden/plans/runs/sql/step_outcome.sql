-- The status and error of each step.
SELECT run_id, step_no, step_name, status, error FROM settled_steps
