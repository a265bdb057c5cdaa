SELECT file_path, line_no, branch, account_no, sub_account, line_text, reject_reason
FROM typed_lines
WHERE reject_reason IS NOT NULL
