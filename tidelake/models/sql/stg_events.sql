SELECT event_id, user_id, event_type, session_id, received_at, event_date, event_hour, page,
       duration_ms, referrer, _ingested_at, _source_file, TIMESTAMP '2024-03-01' AS _transformed_at
FROM described_events
