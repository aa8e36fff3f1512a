-- quarantine_malformed_lines: expected rows, in DuckDB over the tables registered as views under their names.
WITH lines AS (
  SELECT source, line_no, landed_at, value,
         CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line
  FROM corpus_lines)
SELECT source, line_no, value,
       CASE WHEN line = '' THEN 'blank' WHEN strpos(line, chr(9)) = 0 THEN 'no_tab' ELSE 'empty_fields' END AS reason
FROM lines
WHERE strpos(line, chr(9)) = 0 OR replace(substr(line, strpos(line, chr(9)) + 1), chr(9), '') = ''
