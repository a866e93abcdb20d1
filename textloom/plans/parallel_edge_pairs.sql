-- Ordered vertex pairs with two or more multigraph edges.
SELECT src, dst, count(*) AS n_edges, count(DISTINCT edge) AS n_types,
       count(*) - count(DISTINCT (edge, extra)) AS n_repeats
FROM (@include(multigraph_edges))
GROUP BY src, dst HAVING count(*) >= 2
