-- The non-empty lines of the staged files, from line 0, with their fields: null for a line with broken quoting.
SELECT file_id, batch_id, target_table, line_no,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*')
            THEN [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
                  FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] END AS fields
FROM (
  SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no
  FROM (SELECT file_id, batch_id, target_table, regexp_split_to_array(file_text, '\r?\n') AS lines FROM staged_files)
)
WHERE line <> ''
