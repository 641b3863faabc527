fitted AS (
    SELECT *,
        try_strptime(
            regexp_replace(value, '^(\d\d/\d\d/)(\d\d)\z', '\120\2'),
            ['%d/%m/%Y', '%d-%m-%Y', '%Y-%m-%d', '%d/%m/%Y %H:%M:%S', '%Y-%m-%d %H:%M:%S', '%d-%m-%Y %H:%M:%S']
        ) AS moment,
        CASE WHEN year(moment) > 0 THEN list_position(
            [
                '99/99/9999', '99-99-9999', '9999-99-99',
                '99/99/9999 99:99:99', '9999-99-99 99:99:99', '99-99-9999 99:99:99', '99/99/99'
            ],
            regexp_replace(value, '\d', '9', 'g')
        ) END AS format_no
    FROM cells
),
best_formats AS (
    SELECT column_key, format_no AS best_no FROM fitted WHERE format_no IS NOT NULL GROUP BY column_key, format_no
    QUALIFY row_number() OVER (PARTITION BY column_key ORDER BY count(*) DESC, format_no) = 1
),
dates AS (
    SELECT *, CASE WHEN format_no = best_no THEN moment END AS parsed
    FROM fitted LEFT JOIN best_formats USING (column_key)
)
