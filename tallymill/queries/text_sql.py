"""Reference DuckDB SQL for the expected results of the text queries."""

from tallymill.queries.shared_sql import fields, lines, tokens

_WORD_BREAKS = r" \n\r"

WORD_COUNTS = f"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest({fields("line", "' '")}) AS word FROM {lines("prose")})
GROUP BY word
"""

TOP_WORDS_PER_LANGUAGE = f"""
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word)::INT AS place,
       word, count(*) AS occurrences
FROM (SELECT lang, unnest({tokens("text", _WORD_BREAKS)}) AS word FROM documents)
WHERE lang IS NOT NULL
GROUP BY lang, word
QUALIFY place <= 20
"""

FIELD_COUNTS = f"""
WITH delimited AS (
    SELECT *, CASE WHEN folder IN ('employees', 'relations', 'videos') THEN '|'
                   WHEN folder = 'films' THEN '::'
                   WHEN folder = 'trips' THEN ','
                   WHEN folder IN ('matrices', 'dense', 'points') THEN ' ' END AS sep
    FROM input_lines
)
SELECT folder, file_name, len({fields("line", "sep")})::INT AS field_count,
       count(*) AS line_count, max(length(line))::INT AS longest
FROM delimited
WHERE sep IS NOT NULL
GROUP BY ALL
"""

DOCUMENT_WORD_COUNTS = rf"""
WITH text_lines AS (SELECT unnest(string_split_regex(text, '\r\n?|\n')) AS line FROM documents)
SELECT word, count(*) AS occurrences
FROM (SELECT unnest({fields("line", "' '")}) AS word FROM text_lines)
GROUP BY word
"""
