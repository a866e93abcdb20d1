-- Multigraph vertices and edges in one table.
WITH e AS (@include(multigraph_edges))
SELECT 'edge' AS kind, NULL::VARCHAR AS name, src, dst, edge, extra, batch_id, line_no, loaded_at FROM e
UNION ALL
SELECT DISTINCT 'vertex', n, NULL, NULL, NULL, NULL, NULL::BIGINT, NULL::BIGINT, NULL::TIMESTAMPTZ
FROM (SELECT src AS n FROM e UNION ALL SELECT dst FROM e)
