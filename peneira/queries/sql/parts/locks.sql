locks AS (
    SELECT *,
        CASE WHEN type_name IN ('BOOLEAN', 'SMALLINT', 'INTEGER', 'BIGINT', 'NUMERIC', 'DATE', 'TIMESTAMP', 'VARCHAR')
            THEN type_name ELSE 'TEXT' END AS name,
        coalesce(num_precision, 0) AS p, coalesce(num_scale, 0) AS s, coalesce(varchar_len, 0) AS n,
        CASE WHEN name = 'VARCHAR' THEN format('VARCHAR({})', if(n = 0, 255, n))
            WHEN name = 'NUMERIC' AND p != 0 THEN format('NUMERIC({},{})', p, s) ELSE name END AS ddl_type
    FROM locked_columns
)
