WITH ${checked_records}
SELECT record_id, feed, file_name, record_no, raw_text, reason, bad_column
FROM checked_records
WHERE reason IS NOT NULL
