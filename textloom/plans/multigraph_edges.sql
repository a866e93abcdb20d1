-- Multigraph edges: every triple row except header lines and rows with a null end.
SELECT source AS src, target AS dst, edge, extra, batch_id, line_no, loaded_at
FROM kg_triples
WHERE source IS NOT NULL AND target IS NOT NULL
  AND NOT coalesce(line_no = 1 AND source IN ('source', chr(65279) || 'source') AND target = 'target' AND edge = 'edge', false)
