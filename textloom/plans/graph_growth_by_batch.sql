-- New and cumulative property-graph vertices and edges per batch in batch order.
WITH pt AS (@include(property_triples)),
v AS (SELECT label, name, min(batch_id) AS fb FROM (SELECT 'source' AS label, source AS name, batch_id FROM pt UNION ALL SELECT 'target', target, batch_id FROM pt) GROUP BY ALL),
e AS (SELECT source, edge, target, min(batch_id) AS fb FROM pt GROUP BY ALL),
b AS (SELECT DISTINCT batch_id FROM kg_triples),
nv AS (SELECT fb AS batch_id, count(*) AS n FROM v GROUP BY fb),
ne AS (SELECT fb AS batch_id, count(*) AS n FROM e GROUP BY fb)
SELECT b.batch_id, coalesce(nv.n, 0) AS new_vertices, coalesce(ne.n, 0) AS new_edges,
       sum(coalesce(nv.n, 0)) OVER (ORDER BY b.batch_id) AS total_vertices,
       sum(coalesce(ne.n, 0)) OVER (ORDER BY b.batch_id) AS total_edges
FROM b LEFT JOIN nv USING (batch_id) LEFT JOIN ne USING (batch_id)
