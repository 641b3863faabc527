WITH $locks
SELECT target_table, col_name, ddl_type,
    CASE WHEN name = 'NUMERIC' AND p BETWEEN 1 AND 38 AND s BETWEEN 0 AND p THEN format('decimal({},{})', p, s)
        WHEN name IN ('NUMERIC', 'VARCHAR', 'TEXT') THEN 'string'
        WHEN name = 'INTEGER' THEN 'int'
        WHEN name = 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(name) END AS spark_type,
    name = 'NUMERIC' AND spark_type = 'string' AS numeric_overflow
FROM locks
