-- The histories and downloads, with what their names tell.
WITH named AS (
    SELECT file_path, content,
        unnest(regexp_extract(
            file_path, '(?:^|/)Kontoumsaetze_(\d{3})_(\d{7})(\d\d)_(Alle|\d{8}_\d{6})\.csv$',
            ['branch', 'account_no', 'sub_account', 'suffix']
        ))
    FROM statement_files
)
SELECT * EXCLUDE (suffix), try_strptime(suffix, '%Y%m%d_%H%M%S') AS downloaded_at,
    CASE WHEN suffix = 'Alle' THEN 'history' ELSE 'download' END AS kind
FROM named
WHERE suffix = 'Alle' OR downloaded_at IS NOT NULL
