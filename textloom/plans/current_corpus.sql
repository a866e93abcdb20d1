-- Current corpus: the latest delivery per doc_id (ties: greatest body, null lowest), kept
-- only when its body is present and valid UTF-8.
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_deliveries,
           row_number() OVER (PARTITION BY doc_id ORDER BY fetched_at DESC, body DESC NULLS LAST) AS rn
    FROM corpus_docs
)
SELECT doc_id, path, site, channel, lang, fetched_at, n_deliveries, try(decode(body)) AS text
FROM ranked
WHERE rn = 1 AND body IS NOT NULL AND try(decode(body)) IS NOT NULL
