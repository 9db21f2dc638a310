-- The lines of the landing folder: a line break inside a text starts a new line.
SELECT run_ts, unnest(regexp_split_to_array(line_text, '\r\n?|\n')) AS line_text FROM landing_lines
