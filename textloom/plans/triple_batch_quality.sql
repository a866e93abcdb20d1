-- Per-batch load quality report.
WITH lines AS (SELECT DISTINCT ON (batch_id, line_no) batch_id, line_no, source, target, edge FROM kg_triples),
firsts AS (
    SELECT batch_id, line_no,
           min(batch_id * 1000000000 + line_no) OVER (PARTITION BY source, target, edge) AS first_key
    FROM lines
),
rep AS (SELECT batch_id, count(*) AS n_repeat_triples FROM firsts WHERE batch_id * 1000000000 + line_no > first_key GROUP BY batch_id),
base AS (
    SELECT batch_id, count(*) AS n_rows, count(DISTINCT line_no) AS n_distinct_lines,
           bool_or(coalesce(line_no = 1 AND source IN ('source', chr(65279) || 'source') AND target = 'target' AND edge = 'edge', false)) AS has_header,
           count(*) FILTER (WHERE edge IS NULL) AS n_rejects,
           count(*) FILTER (WHERE coalesce(source, '') = '' OR coalesce(target, '') = '') AS n_empty_end,
           count(*) FILTER (WHERE extra IS NOT NULL) AS n_extra,
           min(loaded_at) AS loaded_at
    FROM kg_triples GROUP BY batch_id
)
SELECT b.batch_id, n_rows, n_distinct_lines, has_header, n_rejects, n_empty_end, n_extra,
       coalesce(r.n_repeat_triples, 0) AS n_repeat_triples, loaded_at
FROM base b LEFT JOIN rep r USING (batch_id)
