$shapes,
numbers AS (
    SELECT *,
        CASE WHEN shape = 'INTEGER_PLAIN' THEN regexp_extract(core, '0*(\d+)', 1)
            WHEN is_br OR is_undecided AND NOT has_iso THEN translate(core, ',.', '.')
            WHEN is_iso OR is_undecided AND NOT has_br THEN core END AS magnitude,
        if(is_negative AND magnitude != '0', '-', '') || magnitude AS number_text
    FROM (
        SELECT *, bool_or(is_br) OVER whole AS has_br, bool_or(is_iso) OVER whole AS has_iso
        FROM shapes WINDOW whole AS (PARTITION BY column_key)
    )
)
