-- Accepted triples of the property graph: null ends become '', a leading BOM leaves the source.
SELECT batch_id, line_no, regexp_replace(coalesce(source, ''), '^' || chr(65279), '') AS source,
       coalesce(target, '') AS target, edge
FROM kg_triples
WHERE edge IS NOT NULL
