shapes AS (
    SELECT *,
        CASE WHEN value LIKE '%-' THEN value[:-2] WHEN value LIKE '(%)' THEN value[2:-2]
            WHEN value LIKE '-%' THEN value[2:] END AS unmarked,
        unmarked IS NOT NULL AS is_negative,
        CASE WHEN raw IS NOT NULL THEN regexp_replace(coalesce(unmarked, value, ''), '[R$€%\t-\r\x{85}\pZ]', '', 'g')
        END AS core,
        CASE WHEN core IS NULL OR lower(core) IN ('', 'nan', 'none', 'null', '-', '--') THEN 'EMPTY'
            WHEN regexp_full_match(core, '\d+') THEN 'INTEGER_PLAIN'
            WHEN regexp_full_match(core, '(\d{1,3}(\.\d{3})*|\d+),\d+') THEN 'DECIMAL_COMMA'
            WHEN regexp_full_match(core, '\d{1,3}(\.\d{3}){2,}') THEN 'MULTI_DOT_GROUPED'
            WHEN regexp_full_match(core, '\d{1,3}\.\d{3}') THEN 'SINGLE_DOT_3DIGITS'
            WHEN regexp_full_match(core, '\d+\.\d+') THEN 'SINGLE_DOT_OTHER_DIGITS'
            WHEN regexp_matches(core, '[.,]') THEN 'MALFORMED'
            ELSE 'NOT_NUMERIC_SHAPED' END AS shape,
        shape IN ('DECIMAL_COMMA', 'MULTI_DOT_GROUPED') AS is_br,
        shape = 'SINGLE_DOT_OTHER_DIGITS' AS is_iso,
        shape IN ('INTEGER_PLAIN', 'SINGLE_DOT_3DIGITS') AS is_undecided
    FROM cells
)
