WITH $sheet_cells, $numbers,
sizes AS (
    SELECT sheet_id, pos, count(*) AS n_numbers,
        max(length(split_part(magnitude, '.', 1)))::INT AS whole, max(length(split_part(magnitude, '.', 2)))::INT AS scale,
        CASE WHEN scale > 0 THEN 'NUMERIC'
            WHEN count(try_cast(number_text AS SMALLINT)) = n_numbers THEN 'SMALLINT'
            WHEN count(try_cast(number_text AS INTEGER)) = n_numbers THEN 'INTEGER'
            WHEN count(try_cast(number_text AS BIGINT)) = n_numbers THEN 'BIGINT'
            ELSE 'NUMERIC' END AS type_name
    FROM numbers WHERE number_text IS NOT NULL GROUP BY sheet_id, pos
)
SELECT sheet_id, pos, n_numbers, type_name,
    CASE WHEN type_name = 'NUMERIC' THEN whole + scale END AS num_precision,
    CASE WHEN type_name = 'NUMERIC' THEN scale END AS num_scale,
    if(num_scale = 0, 0.8, 0.9)::DOUBLE AS confidence
FROM sizes
