-- journal_term_similarity: expected rows, in DuckDB over the tables registered as views under their names.
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY doc_id ORDER BY revision DESC, ingested_at DESC, body DESC NULLS LAST,
        updated_at DESC NULLS LAST, status DESC NULLS LAST, journal DESC NULLS LAST,
        title DESC NULLS LAST) AS rn
  FROM abstracts),
current AS (
  SELECT doc_id, revision, updated_at, lower(trim(status)) AS status, journal, title, body
  FROM ranked WHERE rn = 1 AND (status IS NULL OR lower(trim(status)) <> 'retracted')),
adocs AS (SELECT journal, doc_id, translate(body, chr(10) || chr(13) || chr(9), '   ') AS body
          FROM current WHERE body IS NOT NULL AND journal IS NOT NULL),
cnt AS (
  SELECT journal, doc_id, term, count(*) AS c
  FROM (SELECT journal, doc_id, unnest(string_split(body, ' ')) AS term FROM adocs)
  WHERE contains(term, 'gene_') GROUP BY ALL),
n AS (SELECT journal, count(*)::DOUBLE AS n FROM adocs GROUP BY journal),
len AS (SELECT journal, doc_id, sum(c) AS l FROM cnt GROUP BY journal, doc_id),
tf AS (SELECT journal, doc_id, term, c, c::DOUBLE / l AS tf FROM cnt JOIN len USING (journal, doc_id)),
idf AS (SELECT journal, term, ln(any_value(n.n) / sum(c)::DOUBLE) AS idf FROM cnt JOIN n USING (journal) GROUP BY journal, term),
wt AS (SELECT journal, doc_id, term, c, idf.idf * tf AS w FROM tf JOIN idf USING (journal, term) WHERE idf.idf * tf <> 0),
nrm AS (SELECT journal, term, sqrt(sum(c * w * w)) AS norm FROM wt GROUP BY journal, term),
dots AS (
  SELECT a.journal, a.term AS term_a, b.term AS term_b, sum(a.w * b.w) AS dot
  FROM wt a JOIN wt b ON a.journal = b.journal AND a.doc_id = b.doc_id AND a.term <> b.term
  GROUP BY a.journal, a.term, b.term)
SELECT d.journal, term_a, term_b, dot / (na.norm * nb.norm) AS similarity
FROM dots d JOIN nrm na ON na.journal = d.journal AND na.term = term_a
JOIN nrm nb ON nb.journal = d.journal AND nb.term = term_b
WHERE dot / (na.norm * nb.norm) <> 0
