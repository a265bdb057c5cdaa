SELECT file_path, coalesce(kind, 'other') AS kind, branch, account_no, sub_account, downloaded_at,
    'Kontoumsaetze_' || branch || '_' || account_no || sub_account || '_Alle.csv' AS history_name,
    bool_or(inputs.kind = 'history') OVER (PARTITION BY branch, account_no, sub_account) AS has_history,
    octet_length(files.content) AS size_bytes
FROM statement_files files LEFT JOIN named_files inputs USING (file_path)
