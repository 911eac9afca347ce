SELECT * FROM past_run_log
UNION ALL
SELECT strftime(arrived_at, '%Y%m%dT%H%M%SZ'), 'load_bronze', dataset, arrived_at, arrived_at,
       if(verdict = 'ok', 'success', 'failed'), record_count, sha256(content),
       left(if(verdict = 'ok',
               'Loaded ' || record_count || ' rows into bronze.' || dataset || ' from ' || file_name,
               verdict || ': ' || content), 1000)
FROM csv_files JOIN csv_file_validation USING (file_id, dataset)
