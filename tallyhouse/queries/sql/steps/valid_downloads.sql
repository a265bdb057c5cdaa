-- Each downloaded line that can be booked, once.
SELECT DISTINCT * EXCLUDE (reject_reason) FROM typed_downloads WHERE reject_reason IS NULL
