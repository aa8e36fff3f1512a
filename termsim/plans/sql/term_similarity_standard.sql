-- term_similarity_standard: expected rows, in DuckDB over the tables registered as views under their names.
WITH cnt AS (
  SELECT doc_id, term, count(*) AS c
  FROM (SELECT doc_id, unnest(string_split(replace(coalesce(text, ''), chr(10), ' '), ' ')) AS term FROM documents)
  WHERE contains(term, 'and') GROUP BY doc_id, term),
n AS (SELECT count(*)::DOUBLE AS n FROM documents),
len AS (SELECT doc_id, sum(c) AS l FROM cnt GROUP BY doc_id),
tf AS (SELECT doc_id, term, c, l, c::DOUBLE / l AS tf FROM cnt JOIN len USING (doc_id)),
idf AS (SELECT term, ln((SELECT n FROM n) / count(*)::DOUBLE) AS idf FROM cnt GROUP BY term),
wt AS (SELECT doc_id, term, c, idf.idf * tf AS w FROM tf JOIN idf USING (term) WHERE idf.idf * tf <> 0),
nrm AS (SELECT term, sqrt(sum(w * w)) AS norm FROM wt GROUP BY term),
dots AS (
  SELECT a.term AS term_a, b.term AS term_b, sum(a.w * b.w) AS dot
  FROM wt a JOIN wt b ON a.doc_id = b.doc_id AND a.term <> b.term GROUP BY a.term, b.term),
sims AS (
  SELECT term_a, term_b, dot / (na.norm * nb.norm) AS similarity
  FROM dots JOIN nrm na ON na.term = term_a JOIN nrm nb ON nb.term = term_b
  WHERE dot / (na.norm * nb.norm) <> 0)
SELECT row_number() OVER (ORDER BY printf('%.12e', similarity)::DOUBLE DESC, term_a, term_b)::BIGINT AS position,
       term_a, term_b, similarity
FROM sims
