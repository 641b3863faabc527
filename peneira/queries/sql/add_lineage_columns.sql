WITH codes AS (SELECT unit_no, regexp_replace(unit_code, $padding, '', 'g') AS code FROM unit_codes),
named AS (SELECT *, split_part(file_path, '/', -1) AS name FROM raw_sheets)
SELECT sheet_id, row_no, name AS arquivo_origem,
    (
        SELECT arg_min(code, unit_no) FROM codes
        WHERE code != '' AND contains(regexp_replace(name, '\.[^.]*\z', ''), code)
    ) AS unb_arquivo,
    modified_at AS arquivo_atualizado_em
FROM raw_rows JOIN named USING (sheet_id)
