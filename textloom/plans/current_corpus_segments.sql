-- Pieces of each current document before the length test: doc_id, seg_no, segment, terminated.
WITH glued AS (
    SELECT doc_id,
           regexp_extract_all(
               array_to_string(
                   list_filter(
                       list_transform(
                           string_split_regex(replace(text, chr(12288), ' '), '\r\n|\r|\n'),
                           lambda l: regexp_replace(l, '\A[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')),
                       lambda l: l <> ''),
                   ''),
               '[^？！。….]*[？！。….]|[^？！。….]+') AS segs
    FROM (@include(current_corpus))
)
SELECT doc_id, CAST(i - 1 AS INTEGER) AS seg_no, segs[i] AS segment,
       regexp_matches(segs[i], '[？！。….]\z') AS terminated
FROM glued, range(1, len(segs) + 1) AS r(i)
