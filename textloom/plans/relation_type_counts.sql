-- Per relation type: multigraph rows, distinct property edges and their distinct sources.
WITH p AS (SELECT DISTINCT 'source:' || source AS src, edge AS type, 'target:' || target AS dst FROM (@include(property_triples))),
m AS (SELECT edge AS type, count(*) AS n_rows FROM (@include(multigraph_edges)) WHERE edge IS NOT NULL GROUP BY edge)
SELECT p.type, coalesce(m.n_rows, 0) AS n_rows, count(*) AS n_distinct, count(DISTINCT p.src) AS n_sources
FROM p LEFT JOIN m USING (type)
GROUP BY p.type, m.n_rows
