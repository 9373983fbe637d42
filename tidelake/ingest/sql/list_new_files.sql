SELECT prefix, file_name, last_modified, size_bytes
FROM stage_listing JOIN pipes ON starts_with(file_name, prefix)
WHERE last_modified > TIMESTAMP '2024-02-29 23:00:00'
