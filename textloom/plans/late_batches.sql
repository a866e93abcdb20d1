-- Batches that landed before some batch with a smaller id.
WITH landed AS (SELECT batch_id, min(loaded_at) AS landed_at FROM kg_triples GROUP BY batch_id),
w AS (SELECT batch_id, landed_at, max(landed_at) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_landed FROM landed)
SELECT batch_id, landed_at, max_earlier_landed,
       CAST(floor((epoch_us(max_earlier_landed) - epoch_us(landed_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM w WHERE max_earlier_landed > landed_at
