SELECT event_id, user_id, event_type, session_id, received_at, server_time,
       file_name AS _source_file, file_row AS _row_number
FROM landing_events WHERE event_id IS NOT NULL
