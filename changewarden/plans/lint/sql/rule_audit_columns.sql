-- New tables without all audit columns.
SELECT * EXCLUDE (statement),
    array_to_string([
        name FOR name IN ['FC_USUARIO_ACTUALIZA', 'FD_FECHA_ACTUALIZACION', 'FD_FECHA_CREACION']
        IF NOT list_contains([upper(word) FOR word IN regexp_extract_all(statement, '\w+')], name)
    ], ',') AS missing_columns
FROM created_tables
WHERE missing_columns <> ''
