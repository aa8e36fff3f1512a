-- corpus_validation_report: expected rows, in DuckDB over the tables registered as views under their names.
WITH lines AS (
  SELECT source, line_no, landed_at, value,
         CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line
  FROM corpus_lines),
firsts AS (SELECT arg_min(source, (landed_at, source, line_no)) AS source FROM lines GROUP BY line),
nf AS (SELECT source, count(*) AS n_first FROM firsts GROUP BY source)
SELECT source, min(landed_at) AS landed_at, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE line = '')::BIGINT AS n_blank,
       count(*) FILTER (WHERE strpos(line, chr(9)) = 0
                           OR replace(substr(line, strpos(line, chr(9)) + 1), chr(9), '') = '')::BIGINT AS n_malformed,
       count(*) FILTER (WHERE strpos(line, chr(9)) > 0
                          AND replace(substr(line, strpos(line, chr(9)) + 1), chr(9), '') <> ''
                          AND strpos(substr(line, strpos(line, chr(9)) + 1), chr(9)) > 0)::BIGINT AS n_extra_fields,
       count(*) FILTER (WHERE suffix(value, chr(13)))::BIGINT AS n_carriage_return,
       count(*) FILTER (WHERE line = 'doc_id' || chr(9) || 'text')::BIGINT AS n_header,
       (count(*) - coalesce(any_value(nf.n_first), 0))::BIGINT AS n_repeat_lines
FROM lines LEFT JOIN nf USING (source)
GROUP BY source
