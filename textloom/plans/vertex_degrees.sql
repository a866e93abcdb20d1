-- Degrees, distinct neighbours and edge types per multigraph vertex.
WITH e AS (@include(multigraph_edges)),
inc AS (
    SELECT src AS name, dst AS other, edge, 1 AS o, 0 AS i FROM e
    UNION ALL
    SELECT dst, src, edge, 0, 1 FROM e
)
SELECT name, sum(o) AS out_degree, sum(i) AS in_degree,
       count(DISTINCT CASE WHEN other <> name THEN other END) AS n_neighbours,
       count(DISTINCT edge) AS n_edge_types
FROM inc GROUP BY name
