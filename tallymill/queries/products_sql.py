"""Reference DuckDB SQL for the expected results of the product queries."""

from tallymill.queries.shared_sql import fields, integer, lines, tokens

_LINES = f"""(
    SELECT file_name, contains(file_name, 'relation_a') AS is_product,
           {tokens("line", "|")} AS t, {fields("line", "'|'")} AS f
    FROM {lines("relations")}
)"""

DESCRIBED_PRODUCT_LINES = f"""
WITH codes AS (
    SELECT t[1] AS code, max(t[2]) AS description
    FROM {_LINES}
    WHERE NOT is_product AND len(t) >= 2
    GROUP BY code
)
SELECT t[1] AS product_id, t[2] AS price, coalesce(description, '') AS description
FROM {_LINES} LEFT JOIN codes ON code = t[3]
WHERE is_product AND len(t) >= 3
"""

PRODUCT_CODE_PAIRS = f"""
SELECT p.f[3] AS code, {integer("p.f[1]", "BIGINT")} AS product_id,
       {integer("p.f[2]", "INT")}::BIGINT AS price, c.f[2] AS description
FROM {_LINES} p JOIN {_LINES} c ON p.f[3] = c.f[1]
WHERE p.is_product AND NOT c.is_product
  AND product_id IS NOT NULL AND price IS NOT NULL AND len(c.f) >= 2
"""

LOADED_RELATIONS = f"""
SELECT 'product' AS relation, file_name, {integer("t[1]", "BIGINT")} AS product_id,
       {integer("t[2]", "INT")}::BIGINT AS price, t[3] AS code, NULL AS description
FROM {_LINES}
WHERE is_product AND len(t) >= 3 AND product_id IS NOT NULL AND price IS NOT NULL
UNION ALL
SELECT 'code', file_name, NULL, NULL, t[1], t[2] FROM {_LINES} WHERE NOT is_product AND len(t) >= 2
"""

FLAGGED_PRODUCT_DESCRIPTIONS = """
SELECT product_id, price, p.code, coalesce(description, '') AS description,
       c.code IS NOT NULL AS known_code
FROM products p
LEFT JOIN (SELECT code, max(description) AS description FROM product_codes GROUP BY code) c
       ON p.code = c.code
"""

PRODUCT_DESCRIPTIONS = (
    f"SELECT * EXCLUDE (known_code) FROM ({FLAGGED_PRODUCT_DESCRIPTIONS})"
)

PRICE_SUMMARY_BY_DESCRIPTION = f"""
SELECT description, count(*) AS products, count(price) AS priced,
       sum(price)::BIGINT AS total_price, avg(price) AS avg_price
FROM ({PRODUCT_DESCRIPTIONS})
GROUP BY description
"""

CODE_MATCHES = """
WITH p AS (SELECT code, count(*) AS n FROM products GROUP BY code),
c AS (SELECT code, count(*) AS n FROM product_codes GROUP BY code)
SELECT CASE WHEN code IS NULL THEN 'null_key'
            WHEN c.n IS NULL THEN 'left_only'
            WHEN p.n IS NULL THEN 'right_only'
            WHEN c.n = 1 THEN 'single'
            ELSE 'repeated' END AS match,
       count(*) AS keys, coalesce(sum(p.n), 0)::BIGINT AS products,
       coalesce(sum(c.n), 0)::BIGINT AS code_records,
       coalesce(sum(p.n * c.n), 0)::BIGINT AS joined_rows
FROM p FULL JOIN c USING (code)
GROUP BY match
"""
