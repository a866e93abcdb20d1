-- Documents, sentences and sentence-less documents per normalized language and channel.
WITH ranked AS (
    SELECT doc_id, channel, lang, body,
           row_number() OVER (PARTITION BY doc_id ORDER BY fetched_at DESC, body DESC NULLS LAST) AS rn
    FROM corpus_docs
),
current_docs AS (
    SELECT doc_id, channel, lower(trim(lang)) AS lang_norm
    FROM ranked
    WHERE rn = 1 AND body IS NOT NULL AND try(decode(body)) IS NOT NULL
),
per_doc AS (
    SELECT c.doc_id, c.channel, c.lang_norm, count(s.sent_id) AS n
    FROM current_docs c LEFT JOIN (@include(current_corpus_sentences)) s USING (doc_id)
    GROUP BY ALL
)
SELECT lang_norm, channel, count(*) AS n_docs, sum(n) AS n_sentences,
       count(*) FILTER (WHERE n = 0) AS n_empty_docs
FROM per_doc
GROUP BY ALL
