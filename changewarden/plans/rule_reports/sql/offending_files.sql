-- The first five failing files of each report.
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY file_no)::INT AS offender_no, file_no,
    coalesce(file ->> 'fileName', '') AS file_name,
    file ->> 'status' AS file_status,
    count(*) OVER (PARTITION BY run_id) AS offender_count
FROM reported_files
WHERE file_status IN ('FAIL', 'ERROR')
QUALIFY offender_no <= 5
