WITH $locks,
names AS (
    SELECT col_name, count(*) AS n_tables, list(DISTINCT name) AS names, max(s) FILTER (name = 'NUMERIC') AS scale,
        max(CASE name WHEN 'SMALLINT' THEN 5 WHEN 'INTEGER' THEN 10 WHEN 'BIGINT' THEN 19 ELSE greatest(p - s, 0) END)
            AS whole,
        max(n) AS longest
    FROM locks GROUP BY col_name
)
SELECT col_name, n_tables,
    CASE WHEN len(names) = 1 THEN names[1]
        WHEN names <@ ['DATE', 'TIMESTAMP'] THEN 'TIMESTAMP'
        WHEN names <@ ['SMALLINT', 'INTEGER'] THEN 'INTEGER'
        WHEN names <@ ['SMALLINT', 'INTEGER', 'BIGINT'] THEN 'BIGINT'
        WHEN names <@ ['SMALLINT', 'INTEGER', 'BIGINT', 'NUMERIC'] THEN 'NUMERIC'
        ELSE 'TEXT' END AS type_name,
    CASE WHEN type_name = 'NUMERIC' THEN whole + scale END AS num_precision,
    CASE WHEN type_name = 'NUMERIC' THEN scale END AS num_scale,
    CASE WHEN type_name = 'VARCHAR' THEN longest END AS varchar_len
FROM names
