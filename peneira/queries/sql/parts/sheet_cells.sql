cells AS (
    SELECT *, (sheet_id, pos) AS column_key, nullif(regexp_replace(raw, $padding, '', 'g'), '') AS value
    FROM (SELECT sheet_id, row_no, (generate_subscripts(cells, 1) - 1)::INT AS pos, unnest(cells) AS raw FROM raw_rows)
)
