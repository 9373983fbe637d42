SELECT pipe_name,
       (row_number() OVER (
           PARTITION BY pipe_name
           ORDER BY last_load_time DESC, file_name, status, row_count, first_error_message
       ))::INT AS position,
       file_name, status, row_count, first_error_message, last_load_time
FROM load_log
WHERE last_load_time >= TIMESTAMP '2024-02-29 23:00:00'
QUALIFY position <= 100
