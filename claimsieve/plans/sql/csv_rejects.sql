SELECT line_id, file_name, line_no, raw_line, reason
FROM ${parsed_csv_lines}
WHERE reason IS NOT NULL
