"""DuckDB reference SQL for the employee queries."""

from tallymill.queries.shared_sql import integer, lines, tokens, trimmed

_RECORDS = f"""(
    SELECT file_name, t[1] AS id_text, {integer("t[1]", "BIGINT")} AS emp_id, t[2] AS dept_id,
           {integer("t[3]", "INT")}::BIGINT AS salary, t[4] AS emp_info
    FROM (
        SELECT file_name, list_transform({tokens("line", "|")}, lambda p: {trimmed("p")}) AS t
        FROM {lines("employees")}
    )
    WHERE len(t) >= 4 AND salary IS NOT NULL
)"""

HIGH_EARNERS = (
    f"SELECT id_text AS emp_id, salary FROM {_RECORDS} WHERE salary >= 3500000"
)

HIGH_EARNERS_WITH_DEPARTMENT = f"""
SELECT id_text AS emp_id, dept_id, salary FROM {_RECORDS} WHERE salary >= 3500000
"""

LOADED_EMPLOYEES = f"""
SELECT file_name, emp_id, dept_id, salary, emp_info FROM {_RECORDS} WHERE emp_id IS NOT NULL
"""

TOP_EARNERS = f"""
SELECT row_number() OVER (ORDER BY salary DESC, emp_id, dept_id, emp_info)::INT AS place, *
FROM (SELECT DISTINCT emp_id, dept_id, salary, emp_info FROM ({LOADED_EMPLOYEES}))
QUALIFY place <= 3
"""

EXPORTED_LINES = r"""
SELECT layout, regexp_replace(line, '[\r\n]', ' ', 'g') AS line
FROM (
    SELECT 'key_value' AS layout,
           concat(emp_id, chr(9), dept_id, '|', salary, '|', emp_info) AS line
    FROM employees
    UNION ALL
    SELECT 'tuple', concat('(', emp_id, ',(', dept_id, ',', salary, ',', emp_info, '))')
    FROM employees
)
"""

TOP_EARNERS_PER_DEPARTMENT = """
SELECT dept_id,
       row_number() OVER (
           PARTITION BY dept_id ORDER BY salary DESC NULLS LAST, emp_id, emp_info NULLS LAST
       )::INT AS place,
       emp_id, salary, emp_info
FROM employees
WHERE dept_id IS NOT NULL
QUALIFY place <= 3
"""

EARNERS_ABOVE_DEPARTMENT_MEAN = """
SELECT emp_id, dept_id, salary, avg(salary) OVER (PARTITION BY dept_id) AS dept_mean
FROM employees
WHERE dept_id IS NOT NULL
QUALIFY salary > dept_mean
"""

HIGH_EARNING_RECORDS = "SELECT emp_id, salary FROM employees WHERE salary >= 3500000"

TOP_EARNING_RECORDS = """
SELECT row_number() OVER (ORDER BY salary DESC, emp_id, dept_id, emp_info)::INT AS place, *
FROM (SELECT DISTINCT * FROM employees)
QUALIFY place <= 3
"""
