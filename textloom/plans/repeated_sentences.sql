-- Sentences found in at least two current documents.
SELECT sentence, count(DISTINCT doc_id) AS n_docs, count(*) AS n_occurrences, min(doc_id) AS first_doc_id
FROM (@include(current_corpus_sentences))
GROUP BY sentence
HAVING count(DISTINCT doc_id) >= 2
