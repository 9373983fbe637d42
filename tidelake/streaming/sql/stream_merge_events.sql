SELECT event_id, user_id, event_type, session_id, received_at, event_date, event_hour,
       _ingested_at, _source_file
FROM current_events
