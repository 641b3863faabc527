SELECT file_path, modified_at, count(DISTINCT event_id) AS n_events, min(observed_at) AS first_observed,
    max(observed_at) AS last_observed, bool_or(event_kind = 'created') AS was_created
FROM file_events
WHERE event_kind IN ('created', 'modified') AND NOT is_directory AND modified_at IS NOT NULL AND $supported
GROUP BY file_path, modified_at
