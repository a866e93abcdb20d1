-- Per current document: sentence count, total and largest sentence length.
SELECT c.doc_id, c.site, c.channel, count(s.sentence) AS n_sentences,
       coalesce(sum(length(s.sentence)), 0) AS n_chars, CAST(max(length(s.sentence)) AS INTEGER) AS max_sentence_chars
FROM (@include(current_corpus)) c LEFT JOIN (@include(current_corpus_sentences)) s USING (doc_id)
GROUP BY ALL
