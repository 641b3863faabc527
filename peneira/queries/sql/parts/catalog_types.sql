catalog_types AS (
    SELECT *,
        upper(regexp_replace(stored_type, '[^ -~]', '?', 'g')) AS spelled,
        CASE WHEN spelled ^@ 'BOOL' THEN 'BOOLEAN'
            WHEN spelled ^@ 'INT4' OR spelled = 'INT' THEN 'INTEGER'
            WHEN spelled ^@ 'DECIMAL' THEN 'NUMERIC'
            WHEN spelled ^@ 'CHARACTER VARYING' THEN 'VARCHAR'
            ELSE coalesce(
                nullif(regexp_extract(spelled, '^(SMALLINT|INTEGER|BIGINT|NUMERIC|TIMESTAMP|DATE|VARCHAR)'), ''), 'TEXT'
            ) END AS type_name,
        regexp_extract(stored_type, '^[^(]*\( *(\d{1,9}) *(?:, *(\d{1,9}) *)?\)', ['one', 'two']) AS sizes,
        CASE WHEN type_name = 'NUMERIC' THEN try_cast(sizes['one'] AS INT) END AS num_precision,
        CASE WHEN type_name = 'NUMERIC' THEN try_cast(sizes['two'] AS INT) END AS num_scale,
        CASE WHEN type_name = 'VARCHAR' THEN try_cast(sizes['one'] AS INT) END AS varchar_len
    FROM target_catalog
)
