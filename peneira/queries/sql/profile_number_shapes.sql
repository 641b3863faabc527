WITH $sheet_cells, $shapes
SELECT sheet_id, pos,
    count(*) FILTER (is_br OR is_iso OR is_undecided) / greatest(count(value), 1) AS numeric_share,
    count(*) FILTER (shape = 'INTEGER_PLAIN') / greatest(count(value), 1) AS integer_share,
    count(*) FILTER (shape = 'DECIMAL_COMMA' OR is_iso) / greatest(count(value), 1) AS decimal_share,
    bool_or(shape = 'DECIMAL_COMMA') AS has_decimal_comma, bool_or(is_iso) AS has_decimal_dot,
    bool_or(shape IN ('MULTI_DOT_GROUPED', 'SINGLE_DOT_3DIGITS')) AS has_thousands_dot
FROM shapes GROUP BY sheet_id, pos
