-- Relation types between gazetteer kinds of the two ends.
SELECT coalesce(gs.label, 'UNKNOWN') AS source_label, t.edge, coalesce(gt.label, 'UNKNOWN') AS target_label,
       count(*) AS n_rows, count(DISTINCT (t.source, t.target)) AS n_distinct
FROM kg_triples t
LEFT JOIN gazetteer gs ON lower(gs.name) = lower(t.source)
LEFT JOIN gazetteer gt ON lower(gt.name) = lower(t.target)
WHERE t.edge IS NOT NULL
GROUP BY ALL
