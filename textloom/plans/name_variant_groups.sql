-- Names equal after trimming, collapsing white space and lower-casing.
WITH rows AS (SELECT row_number() OVER () AS rid, source, target FROM kg_triples),
names AS (SELECT rid, source AS name FROM rows WHERE source IS NOT NULL UNION ALL SELECT rid, target FROM rows WHERE target IS NOT NULL),
normed AS (SELECT rid, name, lower(regexp_replace(regexp_replace(name, '\A[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g'), '[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS norm FROM names)
SELECT norm, CAST(count(DISTINCT name) AS INTEGER) AS n_variants, list_sort(list(DISTINCT name)) AS variants, count(DISTINCT rid) AS n_rows
FROM normed GROUP BY norm HAVING count(DISTINCT name) >= 2
