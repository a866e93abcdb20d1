-- Every distinct delivery with its copies and status.
WITH latest AS (
    SELECT doc_id, fetched_at AS latest_at, body AS latest_body
    FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY fetched_at DESC, body DESC NULLS LAST) AS rn FROM corpus_docs)
    WHERE rn = 1
),
d AS (
    SELECT doc_id, fetched_at, body, count(*) AS n_copies FROM corpus_docs GROUP BY doc_id, fetched_at, body
)
SELECT d.doc_id, d.fetched_at, md5(d.body) AS body_md5, CAST(octet_length(d.body) AS BIGINT) AS n_bytes, d.n_copies,
       CASE WHEN d.body IS NULL THEN 'null_body'
            WHEN try(decode(d.body)) IS NULL THEN 'invalid_utf8'
            WHEN NOT (d.fetched_at = l.latest_at AND d.body IS NOT DISTINCT FROM l.latest_body) THEN 'superseded'
            WHEN regexp_full_match(decode(d.body), '[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') THEN 'blank'
            ELSE 'current' END AS status
FROM d JOIN latest l USING (doc_id)
