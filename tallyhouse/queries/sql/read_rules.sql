SELECT * FROM file_rules
