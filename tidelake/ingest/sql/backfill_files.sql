WITH requested AS (
    SELECT file_name, count(event_id) AS sound, count(*) - count(event_id) AS unsound
    FROM landing_events GROUP BY ALL
),
attempts AS (
    SELECT file_name, bool_or(status = 'LOADED') AS loaded
    FROM load_log WHERE pipe_name = 'EVENTS_PIPE' GROUP BY ALL
)
SELECT file_name,
       CASE WHEN loaded THEN 'skipped' WHEN NOT loaded THEN 'retried' ELSE 'loaded' END AS action,
       if(loaded, 0, sound) AS rows_added, if(loaded, 0, unsound) AS rows_rejected,
       rows_added + (SELECT count(*)
           FROM raw_events WHERE _source_file = file_name) AS rows_in_table
FROM requested LEFT JOIN attempts USING (file_name)
