WITH attempts AS (
    SELECT *, bool_or(status = 'LOADED') OVER (PARTITION BY pipe_name, file_name) AS has_loaded
    FROM load_log
)
SELECT pipe_name, first_error_message, count(*) AS failed_attempts,
       count(DISTINCT file_name) AS failed_files,
       count(DISTINCT file_name) FILTER (NOT has_loaded) AS unloaded_files,
       max(last_load_time) AS last_failed_at
FROM attempts WHERE status <> 'LOADED' GROUP BY ALL
