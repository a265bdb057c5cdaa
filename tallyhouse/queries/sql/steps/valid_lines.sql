-- The booking lines that can be booked.
SELECT * FROM typed_lines WHERE reject_reason IS NULL
