-- Sentence length statistics per normalized language, with the exact median.
SELECT lower(trim(c.lang)) AS lang_norm, count(*) AS n_sentences,
       CAST(min(length(s.sentence)) AS INTEGER) AS min_len, CAST(max(length(s.sentence)) AS INTEGER) AS max_len,
       avg(length(s.sentence)) AS mean_len, CAST(quantile_cont(length(s.sentence), 0.5) AS DOUBLE) AS median_len
FROM (@include(current_corpus_sentences)) s JOIN (@include(current_corpus)) c USING (doc_id)
GROUP BY 1
