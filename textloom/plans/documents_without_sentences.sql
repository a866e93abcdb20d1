-- Current documents with no sentence and why.
SELECT c.doc_id, c.path,
       CASE WHEN c.text = '' THEN 'empty'
            WHEN regexp_full_match(c.text, '[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'blank'
            ELSE 'fragments_only' END AS reason
FROM (@include(current_corpus)) c
WHERE NOT EXISTS (SELECT 1 FROM (@include(current_corpus_sentences)) s WHERE s.doc_id = c.doc_id)
