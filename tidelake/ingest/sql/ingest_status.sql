WITH files AS (
    SELECT pipe_name, s.*,
           (SELECT bool_or(status = 'LOADED') FROM load_log l
            WHERE l.file_name = s.file_name AND l.pipe_name = p.pipe_name) AS loaded
    FROM pipes p LEFT JOIN stage_listing s ON starts_with(file_name, prefix)
),
last_loads AS (
    SELECT DISTINCT ON (pipe_name) pipe_name, last_load_time, file_name AS last_loaded_file
    FROM load_log WHERE status = 'LOADED' ORDER BY last_load_time DESC, file_name DESC
)
SELECT pipe_name, count(file_name) AS listed_files,
       count(file_name) FILTER (loaded) AS loaded_files,
       count(file_name) FILTER (NOT loaded) AS failed_files,
       count(file_name) FILTER (loaded IS NULL) AS pending_files,
       coalesce(sum(size_bytes) FILTER (loaded IS NOT true), 0)::BIGINT AS waiting_bytes,
       min(last_modified) FILTER (loaded IS NOT true) AS oldest_waiting,
       last_load_time, last_loaded_file
FROM files LEFT JOIN last_loads USING (pipe_name)
GROUP BY ALL
