WITH stored AS (SELECT max(_ingested_at) AS mark FROM staged_events WHERE is_old)
SELECT event_id, user_id, event_type, session_id, received_at, event_date, _ingested_at,
       _source_file,
       CASE WHEN NOT was_stored THEN 'inserted'
            WHEN (SELECT mark IS NULL OR _ingested_at > mark FROM stored) THEN 'updated'
            ELSE 'kept' END AS action
FROM current_events
