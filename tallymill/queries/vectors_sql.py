"""DuckDB reference SQL for the embedding queries."""

FEATURE_RANGES = """
SELECT pos, count(*) AS n, min(x) AS min_value, max(x) AS max_value, max(x) - min(x) AS value_range
FROM (
    SELECT (generate_subscripts(embedding, 1) - 1)::INT AS pos, unnest(embedding)::DOUBLE AS x
    FROM embeddings
)
WHERE isfinite(x)
GROUP BY pos
"""

_LABELLED_ELEMENTS = """elements AS (
    SELECT vec_id, label, generate_subscripts(embedding, 1) AS pos, unnest(embedding)::DOUBLE AS x
    FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64
      AND len(list_filter(embedding, lambda e: isfinite(e))) = 64
)"""

LABEL_SPREAD = f"""
WITH {_LABELLED_ELEMENTS},
gaps AS (SELECT vec_id, label, x - avg(x) OVER (PARTITION BY label, pos) AS gap FROM elements)
SELECT label, count(*) AS n, avg(distance) AS avg_distance, max(distance) AS max_distance
FROM (SELECT label, sqrt(sum(gap * gap)) AS distance FROM gaps GROUP BY vec_id, label)
GROUP BY label
"""

LEAVE_ONE_OUT_PREDICTIONS = f"""
WITH {_LABELLED_ELEMENTS},
ranges AS (SELECT pos, min(x) AS low, max(x) - min(x) AS span FROM elements GROUP BY pos),
scaled AS (
    SELECT vec_id, label, list(if(span = 0, 0, (x - low) / span) ORDER BY pos) AS features
    FROM elements JOIN ranges USING (pos)
    GROUP BY vec_id, label
),
ballots AS (
    SELECT a.vec_id, b.label AS predicted,
           row_number() OVER (
               PARTITION BY a.vec_id ORDER BY list_distance(a.features, b.features), b.vec_id
           ) AS place
    FROM scaled a JOIN scaled b ON a.vec_id <> b.vec_id
    QUALIFY place <= 5
),
winners AS (
    SELECT vec_id, predicted, count(*) AS votes
    FROM ballots
    GROUP BY vec_id, predicted
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY count(*) DESC, min(place)) = 1
)
SELECT vec_id, label, predicted, coalesce(votes, 0)::INT AS votes
FROM scaled LEFT JOIN winners USING (vec_id)
"""
