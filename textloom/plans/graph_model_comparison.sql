-- Multigraph against property graph over the same triples.
WITH e AS (@include(multigraph_edges)),
pt AS (@include(property_triples)),
pv AS (SELECT DISTINCT 'source' AS label, source AS name FROM pt UNION SELECT DISTINCT 'target', target FROM pt)
SELECT
    (SELECT count(*) FROM (SELECT src FROM e UNION SELECT dst FROM e)) AS multi_vertices,
    (SELECT count(*) FROM e) AS multi_edges,
    (SELECT count(*) FROM pv WHERE label = 'source') AS prop_source_vertices,
    (SELECT count(*) FROM pv WHERE label = 'target') AS prop_target_vertices,
    (SELECT count(*) FROM (SELECT DISTINCT source, edge, target FROM pt)) AS prop_edges,
    (SELECT count(*) FROM (SELECT name FROM pv GROUP BY name HAVING count(DISTINCT label) = 2)) AS both_end_names,
    (SELECT count(*) FROM e) - (SELECT count(*) FROM (SELECT DISTINCT src, edge, dst FROM e)) AS repeated_rows
