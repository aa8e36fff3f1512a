-- abstracts_term_similarity: expected rows, in DuckDB over the tables registered as views under their names.
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY doc_id ORDER BY revision DESC, ingested_at DESC, body DESC NULLS LAST,
        updated_at DESC NULLS LAST, status DESC NULLS LAST, journal DESC NULLS LAST,
        title DESC NULLS LAST) AS rn
  FROM abstracts),
current AS (
  SELECT doc_id, revision, updated_at, lower(trim(status)) AS status, journal, title, body
  FROM ranked WHERE rn = 1 AND (status IS NULL OR lower(trim(status)) <> 'retracted')),
adocs AS (SELECT doc_id, translate(body, chr(10) || chr(13) || chr(9), '   ') AS body
          FROM current WHERE body IS NOT NULL),
cnt AS (
  SELECT doc_id, term, count(*) AS c
  FROM (SELECT doc_id, unnest(string_split(body, ' ')) AS term FROM adocs)
  WHERE contains(term, 'gene_') GROUP BY ALL),
n AS (SELECT count(*)::DOUBLE AS n FROM adocs),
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
  WHERE dot / (na.norm * nb.norm) <> 0)
SELECT term_a, term_b, similarity FROM sims
