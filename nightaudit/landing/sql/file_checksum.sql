SELECT file_id, dataset, strlen(content) AS size_bytes, sha256(content) AS checksum,
       first_value(file_id) OVER (PARTITION BY dataset, content ORDER BY arrived_at, file_id) AS first_file_id
FROM csv_files
