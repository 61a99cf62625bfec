SELECT upper(regexp_extract(split_part(line_text, '#', 1), '\S+')) AS symbol, count(*) AS n_lines
FROM symbol_list
WHERE symbol <> ''
GROUP BY ALL
