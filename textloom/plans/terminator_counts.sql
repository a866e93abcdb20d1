-- Sentences per normalized language and final character (terminator or 'none').
SELECT lower(trim(c.lang)) AS lang_norm,
       CASE WHEN right(s.sentence, 1) IN ('？', '！', '。', '…', '.') THEN right(s.sentence, 1) ELSE 'none' END AS ending,
       count(*) AS n_sentences
FROM (@include(current_corpus_sentences)) s JOIN (@include(current_corpus)) c USING (doc_id)
GROUP BY ALL
