-- multi_marker_similarity: expected rows, in DuckDB over the tables registered as views under their names.
WITH lines AS (
  SELECT source, line_no, landed_at, value,
         CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line
  FROM corpus_lines),
parsed AS (
  SELECT source, line_no, split_part(line, chr(9), 1) AS doc_id, split_part(line, chr(9), 2) AS body
  FROM lines
  WHERE strpos(line, chr(9)) > 0
    AND replace(substr(line, strpos(line, chr(9)) + 1), chr(9), '') <> ''),
bodies AS (SELECT DISTINCT doc_id, body FROM parsed),
n AS (SELECT count(DISTINCT doc_id)::DOUBLE AS n FROM parsed),
tok AS (SELECT doc_id, unnest(string_split(body, ' ')) AS term FROM bodies),
cnt AS (
  SELECT m.marker, doc_id, term, count(*) AS c
  FROM tok, (VALUES ('gene_'), ('GENE_')) m(marker)
  WHERE contains(term, m.marker) GROUP BY m.marker, doc_id, term),
len AS (SELECT marker, doc_id, sum(c) AS l FROM cnt GROUP BY marker, doc_id),
tf AS (SELECT marker, doc_id, term, c, c::DOUBLE / l AS tf FROM cnt JOIN len USING (marker, doc_id)),
idf AS (SELECT marker, term, ln((SELECT n FROM n) / sum(c)::DOUBLE) AS idf FROM cnt GROUP BY marker, term),
wt AS (SELECT marker, doc_id, term, c, idf.idf * tf AS w FROM tf JOIN idf USING (marker, term) WHERE idf.idf * tf <> 0),
nrm AS (SELECT marker, term, sqrt(sum(c * w * w)) AS norm FROM wt GROUP BY marker, term),
dots AS (
  SELECT a.marker, a.term AS term_a, b.term AS term_b, sum(a.w * b.w) AS dot
  FROM wt a JOIN wt b ON a.marker = b.marker AND a.doc_id = b.doc_id AND a.term <> b.term
  GROUP BY a.marker, a.term, b.term)
SELECT d.marker, term_a, term_b, dot / (na.norm * nb.norm) AS similarity
FROM dots d JOIN nrm na ON na.marker = d.marker AND na.term = term_a
JOIN nrm nb ON nb.marker = d.marker AND nb.term = term_b
WHERE dot / (na.norm * nb.norm) <> 0
