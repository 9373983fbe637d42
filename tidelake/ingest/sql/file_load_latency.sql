WITH waits AS (
    SELECT pipe_name, last_modified::DATE AS landed_on,
           date_diff('microsecond', last_modified, (
               SELECT min(last_load_time) FROM load_log l
               WHERE l.file_name = s.file_name AND l.pipe_name = p.pipe_name AND status = 'LOADED'
           )) / 1e6 AS seconds
    FROM stage_listing s JOIN pipes p ON starts_with(file_name, prefix)
)
SELECT pipe_name, landed_on, count(*) AS listed_files, count(seconds) AS loaded_files,
       max(seconds) AS max_seconds, quantile_cont(seconds, 0.5) AS median_seconds,
       quantile_cont(seconds, 0.95) AS p95_seconds
FROM waits GROUP BY ALL
