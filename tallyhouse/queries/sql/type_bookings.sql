SELECT DISTINCT * FROM typed_downloads
