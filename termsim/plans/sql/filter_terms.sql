-- filter_terms: expected rows, in DuckDB over the tables registered as views under their names.
WITH lines AS (
  SELECT source, line_no, landed_at, value,
         CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line
  FROM corpus_lines),
parsed AS (
  SELECT source, line_no, split_part(line, chr(9), 1) AS doc_id, split_part(line, chr(9), 2) AS body
  FROM lines
  WHERE strpos(line, chr(9)) > 0
    AND replace(substr(line, strpos(line, chr(9)) + 1), chr(9), '') <> '')
SELECT source, line_no, doc_id, list_filter(string_split(body, ' '), lambda x: contains(x, 'gene_')) AS terms
FROM parsed
