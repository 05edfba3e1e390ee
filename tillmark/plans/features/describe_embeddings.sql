WITH vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS numbers,
           list_filter(embedding::DOUBLE[], lambda x: isfinite(x)) AS usable
    FROM embeddings
)
SELECT vec_id,
       len(numbers)::INTEGER AS dimensions,
       len(list_filter(usable, lambda x: x > 0))::INTEGER AS positive_count,
       CASE WHEN usable IS NOT NULL
            THEN sqrt(coalesce(list_sum(list_transform(usable, lambda x: x * x)), 0))
       END AS l2_norm,
       CASE WHEN len(usable) > 0 THEN list_position(numbers, list_max(usable)) END AS top_position
FROM vectors
