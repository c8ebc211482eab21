"""DuckDB reference SQL for the digit queries."""

LOADED_BITMAPS = """
SELECT *, label IS NOT NULL AND features IS NOT NULL AS valid
FROM (
    SELECT dataset, file_name,
           if(regexp_full_match(stem, '[0-9]{1,9}'), try_cast(stem AS INT), NULL) AS label,
           if(regexp_full_match(digits, '[0-9]+') AND length(digits) = 1024,
              list_transform(string_split(digits, ''), lambda d: try_cast(d AS DOUBLE)),
              NULL) AS features
    FROM (
        SELECT dataset, file_name, regexp_extract(file_name, '^[^._]*') AS stem,
               array_to_string(
                   list_transform(string_split(content, chr(10))[1:32], lambda r: left(r, 32)), ''
               ) AS digits
        FROM (
            SELECT 'train' AS dataset, * FROM train_bitmaps
            UNION ALL SELECT 'test', * FROM test_bitmaps
        )
    )
)
"""

_DATASET_CTES = f"""bitmaps AS MATERIALIZED ({LOADED_BITMAPS}),
train AS (FROM bitmaps WHERE valid AND dataset = 'train'),
test AS (FROM bitmaps WHERE valid AND dataset = 'test'),
train_pixels AS (
    SELECT file_name, label, generate_subscripts(features, 1) AS pos, unnest(features) AS x
    FROM train
)"""

SCALED_BITMAPS = f"""
WITH {_DATASET_CTES},
ranges AS (SELECT pos, min(x) AS low, max(x) - min(x) AS span FROM train_pixels GROUP BY pos)
SELECT file_name, label, list(if(span = 0, 0, (x - low) / span) ORDER BY pos) AS scaled
FROM train_pixels JOIN ranges USING (pos)
GROUP BY file_name, label
"""

BITMAPS_SCALED_BY_TRAINING_RANGES = f"""
WITH {_DATASET_CTES},
ranges AS (SELECT pos, min(x) AS low, max(x) AS high FROM train_pixels GROUP BY pos),
test_pixels AS (
    SELECT file_name, label, generate_subscripts(features, 1) AS pos, unnest(features) AS x
    FROM test
)
SELECT file_name AS test_file, label,
       list(if(high = low, 0, (x - low) / (high - low)) ORDER BY pos) AS scaled,
       count(*) FILTER (x NOT BETWEEN low AND high)::INT AS out_of_range
FROM test_pixels JOIN ranges USING (pos)
GROUP BY file_name, label
"""


def _neighbours_sql(from_clause: str) -> str:
    return f"""(
        WITH {_DATASET_CTES}
        SELECT *, row_number() OVER (
            PARTITION BY test_file ORDER BY distance, train_file
        )::INT AS place
        FROM (
            SELECT test.file_name AS test_file, test.label, train.file_name AS train_file,
                   train.label AS train_label,
                   list_distance(test.features, train.features) AS distance
            FROM {from_clause}
        )
        QUALIFY place <= 20
    )"""


def _majority_vote_sql(neighbours: str) -> str:
    return f"""(
        SELECT k::INT AS k, test_file, label, train_label AS predicted, count(*)::INT AS votes
        FROM {neighbours} JOIN range(1, 21) sizes(k) ON place <= k
        GROUP BY k, test_file, label, train_label
        QUALIFY row_number() OVER (PARTITION BY k, test_file ORDER BY count(*) DESC, min(place)) = 1
    )"""


def _error_rates_sql(predictions: str) -> str:
    return f"""
    SELECT *, trunc(errors / n * 100)::INT AS error_pct
    FROM (
        SELECT k, count(*) FILTER (predicted <> label) AS errors, count(*) AS n
        FROM {predictions}
        GROUP BY k
    )
    """


_NEIGHBOURS = _neighbours_sql("test, train")
_LEAVE_ONE_OUT_NEIGHBOURS = _neighbours_sql(
    "train AS test JOIN train ON test.file_name <> train.file_name"
)
_PREDICTIONS_BY_K = _majority_vote_sql(_NEIGHBOURS)

NEAREST_BITMAPS = (
    f"SELECT test_file, place, train_file, train_label, distance FROM {_NEIGHBOURS}"
)

KNN_PREDICTIONS = (
    f"SELECT test_file, label, predicted, votes FROM {_PREDICTIONS_BY_K} WHERE k = 5"
)

CONFUSION_MATRIX = f"""
SELECT label, predicted, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY label) AS share
FROM {_PREDICTIONS_BY_K}
WHERE k = 3
GROUP BY label, predicted
"""

ERROR_RATES = _error_rates_sql(_PREDICTIONS_BY_K)

LEAVE_ONE_OUT_ERROR_RATES = f"""
SELECT *, row_number() OVER (ORDER BY errors, k) = 1 AS is_best
FROM ({_error_rates_sql(_majority_vote_sql(_LEAVE_ONE_OUT_NEIGHBOURS))})
"""

NEAREST_CENTROID_PREDICTIONS = f"""
WITH {_DATASET_CTES},
centres AS (
    SELECT label AS predicted, list(mean ORDER BY pos) AS centre
    FROM (SELECT label, pos, avg(x) AS mean FROM train_pixels GROUP BY label, pos)
    GROUP BY label
)
SELECT file_name AS test_file, label, predicted, list_distance(features, centre) AS distance
FROM test, centres
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY round(distance, 9), predicted DESC) = 1
"""
