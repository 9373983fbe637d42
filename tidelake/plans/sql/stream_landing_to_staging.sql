SELECT event_id, count(*) AS new_versions
FROM landing_events
WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND received_at IS NOT NULL
  AND file_name NOT IN (
      SELECT file_name FROM load_log WHERE pipe_name = 'EVENTS_PIPE' AND status = 'LOADED')
GROUP BY ALL
