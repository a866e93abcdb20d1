-- Documents and sentences per site, share of all sentences and rank.
WITH per_site AS (
    SELECT c.site, count(DISTINCT c.doc_id) AS n_docs, count(s.sentence) AS n_sentences
    FROM (@include(current_corpus)) c LEFT JOIN (@include(current_corpus_sentences)) s USING (doc_id)
    GROUP BY c.site
)
SELECT site, n_docs, n_sentences,
       CASE WHEN sum(n_sentences) OVER () > 0 THEN n_sentences / sum(n_sentences) OVER () ELSE 0.0 END AS share,
       CAST(rank() OVER (ORDER BY n_sentences DESC) AS INTEGER) AS rank
FROM per_site
