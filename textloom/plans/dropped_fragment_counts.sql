-- Per document with segments: short terminated fragments dropped by segmentation.
SELECT doc_id, count(*) AS n_segments,
       count(*) FILTER (WHERE terminated AND length(segment) < 5) AS n_dropped,
       coalesce(sum(length(segment)) FILTER (WHERE terminated AND length(segment) < 5), 0) AS dropped_chars
FROM (@include(current_corpus_segments))
GROUP BY doc_id
