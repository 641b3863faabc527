WITH $locks, $catalog_types
SELECT target_table, col_name,
    CASE WHEN stored_type IS NULL THEN 'add'
        WHEN stored.type_name != name THEN 'retype'
        WHEN name = 'NUMERIC' AND (p > coalesce(stored.num_precision, 0) OR s > coalesce(stored.num_scale, 0))
            OR name = 'VARCHAR' AND n > coalesce(stored.varchar_len, 0) THEN 'widen' END AS change_kind,
    stored_type AS old_type, ddl_type AS new_type, change_kind = 'retype' AND name = 'TEXT' AS is_regression
FROM locks LEFT JOIN catalog_types AS stored USING (target_table, col_name)
WHERE change_kind IS NOT NULL
