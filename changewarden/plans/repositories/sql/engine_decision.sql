-- Whether a repository clearly targets PostgreSQL.
WITH configured AS (
    SELECT repo_id,
        lower(arg_max(value, line_no) FILTER (key = 'url')) AS url,
        lower(arg_max(value, line_no) FILTER (key = 'driver')) AS class
    FROM connection_files LEFT JOIN properties_file_lines USING (repo_id, rel_path)
    GROUP BY repo_id
),
decided AS (
    SELECT repo_id,
        CASE
            WHEN contains(url, 'jdbc:postgresql') THEN 'postgres'
            WHEN contains(url, 'jdbc:oracle') THEN 'oracle'
            WHEN regexp_matches(url, 'jdbc:snowflake|snowflakecomputing\.com') THEN 'snowflake'
            ELSE 'unknown'
        END AS url_engine,
        CASE
            WHEN contains(class, 'postgresql') THEN 'postgres'
            WHEN contains(class, 'oracle') THEN 'oracle'
            WHEN contains(class, 'snowflake') THEN 'snowflake'
            ELSE 'unknown'
        END AS driver_engine,
        CASE
            WHEN configured.repo_id IS NULL THEN 'no_properties'
            WHEN url_engine = 'oracle' AND driver_engine = 'postgres' THEN 'ambiguous'
            WHEN 'snowflake' IN (url_engine, driver_engine) THEN 'snowflake'
            WHEN 'oracle' IN (url_engine, driver_engine) THEN 'oracle'
            WHEN 'postgres' NOT IN (url_engine, driver_engine) THEN 'unknown'
        END AS reject_reason
    FROM repos LEFT JOIN configured USING (repo_id)
)
SELECT repo_id, url_engine, driver_engine, reject_reason IS NULL AS accepted, reject_reason
FROM decided
