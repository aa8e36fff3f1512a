-- curated_pair_evaluation: expected rows, in DuckDB over the tables registered as views under their names.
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
docs AS (SELECT DISTINCT doc_id FROM parsed),
tok AS (SELECT doc_id, unnest(string_split(body, ' ')) AS term FROM bodies),
cnt AS (
  SELECT doc_id, term, count(*) AS c FROM tok WHERE contains(term, 'gene_') GROUP BY doc_id, term),
n AS (SELECT count(*)::DOUBLE AS n FROM docs),
len AS (SELECT doc_id, sum(c) AS l FROM cnt GROUP BY doc_id),
tf AS (SELECT doc_id, term, c, l, c::DOUBLE / l AS tf FROM cnt JOIN len USING (doc_id)),
idf AS (SELECT term, ln((SELECT n FROM n) / sum(c)::DOUBLE) AS idf FROM cnt GROUP BY term),
wt AS (SELECT doc_id, term, c, idf.idf * tf AS w FROM tf JOIN idf USING (term) WHERE idf.idf * tf <> 0),
nrm AS (SELECT term, sqrt(sum(c * w * w)) AS norm FROM wt GROUP BY term),
dots AS (
  SELECT a.term AS term_a, b.term AS term_b, sum(a.w * b.w) AS dot
  FROM wt a JOIN wt b ON a.doc_id = b.doc_id AND a.term <> b.term GROUP BY a.term, b.term),
sims AS (
  SELECT term_a, term_b, dot / (na.norm * nb.norm) AS similarity
  FROM dots JOIN nrm na ON na.term = term_a JOIN nrm nb ON nb.term = term_b
  WHERE dot / (na.norm * nb.norm) <> 0),
s_len AS (SELECT doc_id, sum(c) AS l FROM cnt GROUP BY doc_id),
s_tf AS (SELECT doc_id, term, c, l, c::DOUBLE / l AS tf FROM cnt JOIN s_len USING (doc_id)),
s_idf AS (SELECT term, ln((SELECT n FROM n) / count(*)::DOUBLE) AS idf FROM cnt GROUP BY term),
s_wt AS (SELECT doc_id, term, c, s_idf.idf * tf AS w FROM s_tf JOIN s_idf USING (term) WHERE s_idf.idf * tf <> 0),
s_nrm AS (SELECT term, sqrt(sum(w * w)) AS norm FROM s_wt GROUP BY term),
s_dots AS (
  SELECT a.term AS term_a, b.term AS term_b, sum(a.w * b.w) AS dot
  FROM s_wt a JOIN s_wt b ON a.doc_id = b.doc_id AND a.term <> b.term GROUP BY a.term, b.term),
s_sims AS (
  SELECT term_a, term_b, dot / (na.norm * nb.norm) AS similarity
  FROM s_dots JOIN s_nrm na ON na.term = term_a JOIN s_nrm nb ON nb.term = term_b
  WHERE dot / (na.norm * nb.norm) <> 0),
cur AS (
  SELECT least(a, b) AS term_a, greatest(a, b) AS term_b, related, curated_at
  FROM (SELECT lower(regexp_replace(term_a, '^\s+|\s+$', '', 'g')) AS a,
               lower(regexp_replace(term_b, '^\s+|\s+$', '', 'g')) AS b, related, curated_at
        FROM curated_pairs)
  WHERE a <> b),
latest AS (SELECT term_a, term_b, max(curated_at) AS t, count(*) AS n FROM cur GROUP BY term_a, term_b),
judged AS (
  SELECT l.term_a, l.term_b, bool_and(c.related) AS related, l.n::BIGINT AS n_judgements
  FROM latest l JOIN cur c ON c.term_a = l.term_a AND c.term_b = l.term_b AND c.curated_at = l.t
  GROUP BY l.term_a, l.term_b, l.n),
evaluation AS (
  SELECT j.term_a, j.term_b, j.related, j.n_judgements, c.similarity AS compat, s.similarity AS standard
  FROM judged j
  LEFT JOIN sims c ON c.term_a = j.term_a AND c.term_b = j.term_b
  LEFT JOIN s_sims s ON s.term_a = j.term_a AND s.term_b = j.term_b)
SELECT term_a, term_b, related, n_judgements, compat, standard FROM evaluation
