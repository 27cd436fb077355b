-- Every anchor is scored against every other row. Its five best of the same label are its positives, and each of those
-- gets the three best of another label that have from 50 to 95 percent of its score.
WITH quantized AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT
        anchor.vec_id AS anchor_id,
        other.vec_id,
        anchor.label = other.label AS has_same_label,
        list_sum(list_transform(list_zip(anchor.vector, other.vector), lambda it: it[1] * it[2]))::BIGINT AS score
    FROM quantized AS anchor
    JOIN quantized AS other ON len(anchor.vector) = len(other.vector) AND anchor.vec_id <> other.vec_id
    WHERE anchor.vec_id % 50 = 0
),
positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score
    FROM scored
    WHERE has_same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT
    anchor_id,
    positive_id,
    row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id AS negative_id,
    positive_score,
    score AS negative_score
FROM positives
JOIN scored USING (anchor_id)
WHERE NOT has_same_label AND 100 * score BETWEEN 50 * positive_score AND 95 * positive_score
QUALIFY rank <= 3
