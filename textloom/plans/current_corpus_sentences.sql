-- Sentences of the current corpus: doc_id, sent_id, sentence.
-- Current version: latest fetched_at, ties to the greatest body (null lowest);
-- null or invalid UTF-8 bodies drop the document. Lines are stripped of the
-- white-space class, blank lines dropped, the rest glued and cut after each
-- terminator; short terminated pieces (< 5 code points) are dropped.
WITH ranked AS (
    SELECT doc_id, body,
           row_number() OVER (PARTITION BY doc_id ORDER BY fetched_at DESC, body DESC NULLS LAST) AS rn
    FROM corpus_docs
),
current_docs AS (
    SELECT doc_id, decode(body) AS text
    FROM ranked
    WHERE rn = 1 AND body IS NOT NULL AND try(decode(body)) IS NOT NULL
),
pieces AS (
    SELECT doc_id,
           list_transform(
               list_filter(
                   regexp_extract_all(
                       array_to_string(
                           list_filter(
                               list_transform(
                                   string_split_regex(replace(text, chr(12288), ' '), '\r\n|\r|\n'),
                                   lambda l: regexp_replace(l, '\A[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')),
                               lambda l: l <> ''),
                           ''),
                       '[^？！。….]*[？！。….]|[^？！。….]+'),
                   lambda p: NOT regexp_matches(p, '[？！。….]\z') OR length(p) >= 5),
               lambda p: regexp_replace(p, '\A[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')
           ) AS sents
    FROM current_docs
)
SELECT doc_id, CAST(i - 1 AS INTEGER) AS sent_id, sents[i] AS sentence
FROM pieces, range(1, len(sents) + 1) AS r(i)
