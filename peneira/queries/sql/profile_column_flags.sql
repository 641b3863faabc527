WITH $sheet_cells
SELECT sheet_id, pos,
    count(*) FILTER (regexp_matches(value, '^0\d')) > 0 AS has_leading_zero,
    count(*) FILTER (regexp_matches(value, '[A-Za-z]')) > 0 AS has_alpha,
    count(*) FILTER (regexp_matches(value, '[R$€]')) > 0 AS has_currency,
    count(*) FILTER (contains(value, '%')) > 0 AS has_percent,
    coalesce(avg((regexp_full_match(value, '\d+'))::INT), 0) AS digits_only_share
FROM cells GROUP BY sheet_id, pos
