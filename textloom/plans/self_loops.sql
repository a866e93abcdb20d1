-- Names with edges to themselves, per relation type.
SELECT src AS name, edge, count(*) AS n_edges, min(batch_id) AS first_batch
FROM (@include(multigraph_edges)) WHERE src = dst GROUP BY src, edge
