WITH logged AS (
    SELECT *, count(*) OVER (PARTITION BY target_table, col_name, bad_value) AS frequency
    FROM anomaly_log JOIN load_control USING (file_path)
)
SELECT target_table, col_name, count(*) AS n_anomalies, count(DISTINCT file_path) AS n_files,
    first(bad_value ORDER BY frequency DESC, bad_value) AS top_value, max(frequency) AS top_count,
    (row_number() OVER (PARTITION BY target_table ORDER BY count(*) DESC, col_name))::INT AS hotspot_rank
FROM logged GROUP BY target_table, col_name
