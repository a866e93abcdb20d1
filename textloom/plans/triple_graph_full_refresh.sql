-- The property graph rebuilt from every accepted triple.
WITH pt AS (@include(property_triples))
SELECT DISTINCT 'vertex' AS kind, 'source:' || source AS id, 'source' AS label, source AS name, 1 AS chapter,
       NULL::VARCHAR AS src, NULL::VARCHAR AS type, NULL::VARCHAR AS dst FROM pt
UNION
SELECT DISTINCT 'vertex', 'target:' || target, 'target', target, 2, NULL, NULL, NULL FROM pt
UNION
SELECT DISTINCT 'edge', NULL, NULL, NULL, NULL, 'source:' || source, edge, 'target:' || target FROM pt
