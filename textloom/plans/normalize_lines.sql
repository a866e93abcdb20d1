-- Every line of every current document, normalized, empty lines included.
WITH l AS (
    SELECT doc_id,
           list_transform(string_split_regex(replace(text, chr(12288), ' '), '\r\n|\r|\n'),
                          lambda x: regexp_replace(x, '\A[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) AS lines
    FROM (@include(current_corpus))
)
SELECT doc_id, CAST(i - 1 AS INTEGER) AS line_no, lines[i] AS line FROM l, range(1, len(lines) + 1) AS r(i)
