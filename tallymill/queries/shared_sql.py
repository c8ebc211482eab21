"""DuckDB expression builders for the parsing rules shared by the reference queries."""


def lines(folder: str) -> str:
    """Build a subquery that selects the lines of one archived folder."""
    return f"(SELECT file_name, line FROM input_lines WHERE folder = '{folder}')"


def fields(text: str, sep: str) -> str:
    """Build SQL to split text and drop trailing empty fields. ``sep`` is an SQL expression."""
    split_expr = f"string_split({text}, {sep})"
    last_non_empty_index = (
        f"list_max(list_transform({split_expr}, lambda p, n: if(p = '', 0, n)))"
    )
    return f"if({text} = '', [''], list_slice({split_expr}, 1, {last_non_empty_index}))"


def tokens(text: str, delimiters: str = r" \t\f") -> str:
    """Build SQL to split text into non-empty tokens on any of the delimiter characters."""
    return f"regexp_extract_all({text}, '[^{delimiters}]+')"


def trimmed(text: str) -> str:
    """Build SQL to trim leading and trailing characters from U+0000 through U+0020."""
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def integer(text: str, data_type: str) -> str:
    """Build SQL to parse text as the given integer type, yielding null if invalid."""
    return f"if(regexp_full_match({text}, '[+-]?[0-9]+'), try_cast({text} AS {data_type}), NULL)"


def decimal(text: str) -> str:
    """Build SQL to parse text as a finite double, yielding null if invalid."""
    is_decimal = rf"regexp_full_match({text}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    value = f"try_cast({text} AS DOUBLE)"
    return f"if({is_decimal} AND isfinite({value}), {value}, NULL)"


def half_up(value: str, digits: int) -> str:
    """Build SQL to round a double, with ties rounded towards positive infinity."""
    return f"floor({value} * {10**digits} + 0.5) / {10**digits}"
