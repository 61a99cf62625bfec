SELECT file_name, [trim(name, E' \t\r\n') FOR name IN string_split(line_text, ',')] AS names,
       list_has_all(names, ['open_time', 'open', 'high', 'low', 'close', 'volume', 'turnover']) AS is_complete
FROM raw_csv_lines
WHERE line_no = 1
