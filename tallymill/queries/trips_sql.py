"""Reference DuckDB SQL for the expected results of the dispatch queries."""

from tallymill.queries.shared_sql import fields, integer, lines

_MONTH, _DAY, _YEAR = (
    f"try_cast(split_part(trip_date, '/', {part}) AS INT)" for part in (1, 2, 3)
)

_DAY_INDEX = f"""if(
    regexp_full_match(trip_date, '[0-9]{{1,4}}/[0-9]{{1,4}}/[0-9]{{1,4}}') AND {_YEAR} >= 1,
    isodow(try(make_date({_YEAR}, {_MONTH}, {_DAY}))) - 1,
    NULL
)"""

_WEEKDAY = "['MON', 'TUE', 'WED', 'THR', 'FRI', 'SAT', 'SUN'][day_index + 1]"


def _parse_lines_sql(source: str) -> str:
    return f"""(
        SELECT file_name, line, len(f) AS field_count, f[1] AS region, f[2] AS trip_date,
               {integer("f[3]", "INT")} AS vehicles, {integer("f[4]", "INT")} AS trips
        FROM (SELECT *, {fields("line", "','")} AS f FROM {source})
    )"""


_LINES = _parse_lines_sql(lines("trips"))

_LATEST_DELIVERY_LINES = _parse_lines_sql("""(
    FROM dispatch_deliveries QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY file_name)
)""")

_FOUR_FIELD_REPORTS = f"""
SELECT region, trip_date, vehicles, trips FROM {_LINES} WHERE field_count = 4
"""


def _day_totals_sql(reports: str) -> str:
    return f"""(
        SELECT region, {_DAY_INDEX} AS day_index, count(*) AS reports,
               sum(trips)::BIGINT AS trips, sum(vehicles)::BIGINT AS vehicles
        FROM {reports}
        WHERE region IS NOT NULL AND day_index IS NOT NULL
          AND trips IS NOT NULL AND vehicles IS NOT NULL
        GROUP BY ALL
    )"""


def _weekday_totals_sql(reports: str) -> str:
    return f"SELECT region, {_WEEKDAY} AS weekday, trips, vehicles FROM {_day_totals_sql(reports)}"


WEEKDAY_TOTALS_OF_LINES = _weekday_totals_sql(f"({_FOUR_FIELD_REPORTS})")

WEEKDAY_TOTALS_OF_REPORTS = _weekday_totals_sql("daily_trips")

MERGED_WEEKDAY_TOTALS = _weekday_totals_sql(
    f"(FROM daily_trips UNION ALL {_FOUR_FIELD_REPORTS})"
)

CORRECTED_WEEKDAY_TOTALS = f"""
SELECT region, {_WEEKDAY} AS weekday, reports, trips, vehicles
FROM {_day_totals_sql(f"(FROM {_LATEST_DELIVERY_LINES} WHERE field_count = 4)")}
"""

WEEKDAY_TOTAL_TUPLES = f"""
SELECT *, concat('((', region, ',', weekday, '),(', trips, ',', vehicles, '))') AS out_line
FROM ({_weekday_totals_sql(_LINES)})
"""

QUARANTINED_LINES = f"""
SELECT file_name, line,
       CASE WHEN field_count <> 4 THEN 'field_count'
            WHEN {_DAY_INDEX} IS NULL THEN 'bad_date'
            WHEN vehicles IS NULL THEN 'bad_vehicles'
            WHEN trips IS NULL THEN 'bad_trips' END AS reason
FROM {_LINES}
WHERE reason IS NOT NULL
"""

REGION_WEEKDAY_GRID = f"""
WITH grid AS (
    SELECT region, unnest(range(7))::INT AS day_index
    FROM (SELECT DISTINCT region FROM daily_trips WHERE region IS NOT NULL)
)
SELECT region, day_index, {_WEEKDAY} AS weekday, coalesce(reports, 0) AS reports,
       coalesce(trips, 0) AS trips, coalesce(vehicles, 0) AS vehicles
FROM grid LEFT JOIN {_day_totals_sql("daily_trips")} USING (region, day_index)
"""

BUSIEST_WEEKDAY_PER_REGION = f"""
SELECT region, {_WEEKDAY} AS weekday, trips, vehicles,
       trips / nullif(vehicles, 0) AS trips_per_vehicle
FROM {_day_totals_sql("daily_trips")}
QUALIFY row_number() OVER (PARTITION BY region ORDER BY trips DESC, day_index) = 1
"""
