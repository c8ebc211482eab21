"""Reference DuckDB SQL for the expected results of the matrix queries."""

from tallymill.queries.shared_sql import integer, lines, tokens


def _sum_cells_sql(entries: str) -> str:
    return f"(SELECT i, j, sum(v)::BIGINT AS v FROM ({entries}) WHERE v IS NOT NULL GROUP BY i, j)"


def _parse_entries_sql(folder: str, split_expr: str) -> str:
    return f"""
        SELECT file_name AS matrix_name, {integer("t[1]", "BIGINT")} AS i,
               {integer("t[2]", "BIGINT")} AS j, {integer("t[3]", "INT")} AS v
        FROM (SELECT file_name, {split_expr} AS t FROM {lines(folder)})
        WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL
    """


def _named_matrix_sql(name: str) -> str:
    return _sum_cells_sql(f"FROM matrix_cells WHERE matrix_name = '{name}'")


def _product_terms_sql(left: str, right: str) -> str:
    return f"SELECT l.i, r.j, l.v * r.v AS v FROM {left} l JOIN {right} r ON l.j = r.i"


def _power_iteration_cte(iteration: int) -> str:
    return f"""weights_{iteration} AS MATERIALIZED (
        SELECT i AS idx,
               sum(abs(v) * weight) / nullif(sum(sum(abs(v) * weight)) OVER (), 0) AS weight
        FROM a JOIN weights_{iteration - 1} ON j = idx
        GROUP BY i
    )"""


LOADED_MATRICES = _parse_entries_sql("matrices", tokens("line"))

_DENSE_ENTRIES = _parse_entries_sql("dense", "string_split(line, ' ')")

_FILE_TERMS = _product_terms_sql(
    _sum_cells_sql(f"{LOADED_MATRICES} AND matrix_name = 'matrix_a'"),
    _sum_cells_sql(f"{LOADED_MATRICES} AND matrix_name = 'matrix_b'"),
)

_DENSE_TERMS = _product_terms_sql(
    _sum_cells_sql(
        f"{_DENSE_ENTRIES} AND matrix_name = 'matrix_a' AND i BETWEEN 0 AND 11"
    ),
    _sum_cells_sql(
        f"{_DENSE_ENTRIES} AND matrix_name = 'matrix_b' AND j BETWEEN 0 AND 7"
    ),
)

SUM_OF_FILES = f"SELECT * FROM {_sum_cells_sql(LOADED_MATRICES)}"

PRODUCT_OF_FILES = f"SELECT * FROM {_sum_cells_sql(_FILE_TERMS)}"

PRODUCT_OF_FILES_WITH_TERMS = f"""
SELECT i, j, sum(v)::BIGINT AS v, count(*) AS terms FROM ({_FILE_TERMS}) GROUP BY i, j
"""

DENSE_PRODUCT = f"""
SELECT i, j, coalesce(v, 0) AS v
FROM (SELECT range // 8 AS i, range % 8 AS j FROM range(12 * 8))
LEFT JOIN {_sum_cells_sql(_DENSE_TERMS)} USING (i, j)
"""

SUM_OF_SQUARE_MATRICES = f"""
SELECT * FROM {_sum_cells_sql("FROM matrix_cells WHERE matrix_name IN ('a', 'b', 'c')")}
"""

CELL_PRODUCTS = """
SELECT i, j, count(*) AS factors, if(bool_or(v = 0), 0, product(v)) AS product
FROM matrix_cells
WHERE matrix_name IN ('a', 'b', 'c') AND v IS NOT NULL
GROUP BY i, j
"""

CELLS_IN_KEY_ORDER = f"""
SELECT *, row_number() OVER (ORDER BY concat(i, ',', j)) AS text_place,
       row_number() OVER (ORDER BY i, j) AS number_place
FROM {_named_matrix_sql("a")}
"""

TALL_TIMES_SMALL = f"""SELECT * FROM {_sum_cells_sql(_product_terms_sql(_named_matrix_sql("tall"), _named_matrix_sql("small")))}"""

SHAPES = """
WITH cells AS (
    SELECT matrix_name, i, j, count(*) AS all_rows, count(v) AS filled
    FROM matrix_cells
    GROUP BY ALL
),
shapes AS (
    SELECT matrix_name, sum(all_rows)::BIGINT AS entries,
           sum(all_rows - filled)::BIGINT AS null_entries,
           count(*) FILTER (filled > 0) AS cells, count(*) FILTER (filled > 1) AS repeated_cells,
           count(DISTINCT i) FILTER (filled > 0) AS used_rows,
           count(DISTINCT j) FILTER (filled > 0) AS used_columns,
           max(i) FILTER (filled > 0) AS max_i, max(j) FILTER (filled > 0) AS max_j
    FROM cells
    GROUP BY matrix_name
)
SELECT *, cells > 0 AND cells = used_rows * used_columns AS is_dense FROM shapes
"""

_A_TIMES_B = _product_terms_sql(_named_matrix_sql("a"), _named_matrix_sql("b"))

PRODUCT = f"SELECT * FROM {_sum_cells_sql(_A_TIMES_B)}"

PRODUCT_PLUS_MATRIX = f"""SELECT * FROM {_sum_cells_sql(_A_TIMES_B + " UNION ALL FROM " + _named_matrix_sql("c"))}"""

CHAIN_PRODUCT = f"""SELECT * FROM {_sum_cells_sql(_product_terms_sql(_sum_cells_sql(_A_TIMES_B), _named_matrix_sql("c")))}"""

GRAM_MATRIX = f"""
WITH a AS {_named_matrix_sql("a")}
SELECT l.j AS j1, r.j AS j2, count(*) AS shared_rows, sum(l.v * r.v)::BIGINT AS v
FROM a l JOIN a r ON l.i = r.i AND l.j <= r.j
GROUP BY j1, j2
"""

DOMINANT_INDICES = f"""
WITH a AS MATERIALIZED {_named_matrix_sql("a")},
weights_0 AS (SELECT DISTINCT unnest([i, j]) AS idx, 1::DOUBLE AS weight FROM a),
{", ".join(_power_iteration_cte(iteration) for iteration in range(1, 11))}
SELECT idx, coalesce(weights_10.weight, 0) AS weight FROM weights_0 LEFT JOIN weights_10 USING (idx)
"""
