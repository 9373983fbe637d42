WITH logged AS (
    SELECT file_name, count(*) AS loads, max(coalesce(row_count, 0)) AS logged_rows
    FROM load_log WHERE pipe_name = 'EVENTS_PIPE' AND status = 'LOADED' GROUP BY ALL
),
held AS (
    SELECT _source_file AS file_name, count(*) AS n, count(DISTINCT _row_number) AS positions
    FROM raw_events WHERE _source_file IS NOT NULL GROUP BY ALL
)
SELECT file_name, coalesce(loads, 0) AS load_count, logged_rows, coalesce(n, 0) AS stored_rows,
       coalesce(positions, 0) AS stored_positions,
       CASE sign(stored_rows - logged_rows) WHEN 0 THEN 'ok' WHEN -1 THEN 'short'
            WHEN 1 THEN 'surplus' ELSE 'unlogged' END AS verdict
FROM logged FULL JOIN held USING (file_name)
