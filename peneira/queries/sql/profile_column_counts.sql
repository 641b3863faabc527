WITH $sheet_cells
SELECT sheet_id, pos, count(*) AS n_total, count(*) - count(raw) AS n_null, count(raw) - count(value) AS n_blank,
    count(value) AS n_values, count(DISTINCT value) AS n_distinct,
    coalesce(min(length(value)), 0)::INT AS min_len, coalesce(max(length(value)), 0)::INT AS max_len,
    n_values > 0 AND min_len = max_len AS fixed_width
FROM cells GROUP BY sheet_id, pos
