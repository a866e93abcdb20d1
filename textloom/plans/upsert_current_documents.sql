-- The current-documents table after merging every delivery.
SELECT doc_id, fetched_at, path, lang, text, n_deliveries FROM (@include(current_corpus))
