WITH $sheet_cells, $shapes
SELECT sheet_id, pos,
    count(*) FILTER (is_br) AS n_br, count(*) FILTER (is_iso) AS n_iso, count(*) FILTER (is_undecided) AS n_undecided,
    CASE WHEN n_br > 0 AND n_iso > 0 THEN 'CONFLICT' WHEN n_iso > 0 THEN 'ISO'
        WHEN n_br + n_undecided > 0 THEN 'BR' ELSE 'UNKNOWN' END AS convention
FROM shapes GROUP BY sheet_id, pos
