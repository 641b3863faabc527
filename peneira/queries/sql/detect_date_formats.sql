WITH $sheet_cells, $dates
SELECT sheet_id, pos,
    [
        'dd/MM/yyyy', 'dd-MM-yyyy', 'yyyy-MM-dd', 'dd/MM/yyyy HH:mm:ss', 'yyyy-MM-dd HH:mm:ss', 'dd-MM-yyyy HH:mm:ss',
        'dd/MM/yy'
    ][best_no] AS best_format,
    count(value) AS n_values, count(parsed) AS n_parsed,
    CASE WHEN n_parsed * 100 >= n_values * 95 THEN if(bool_and(parsed = parsed::DATE), 'DATE', 'TIMESTAMP')
    END AS date_type
FROM dates WHERE best_no IS NOT NULL GROUP BY sheet_id, pos, best_no
