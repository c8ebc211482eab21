"""Edge-case tests for column expressions. Malformed values are synthetic."""

import math
from datetime import date
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tallymill.functions import bitmaps, dates, numbers, text, vectors
from tests.helpers import make_df, settings


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, data_type="string"):
        df = make_df(spark, [(value,) for value in values], f"x {data_type}")
        return df.select(expression).toArrow()[0].to_pylist()

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    def assert_cases(expression, cases, data_type="string"):
        assert dict(zip(cases, evaluate(expression, cases, data_type))) == cases

    return assert_cases


@pytest.mark.parametrize("sep", ["|", "::", " & ", "."])
def test_split_fields_drops_only_trailing_empty_fields(evaluate, sep):
    def split_in_python(line):
        fields = line.split(sep)
        while line and fields and not fields[-1]:
            fields.pop()
        return fields

    lines = [
        "".join(parts)
        for n in range(6)
        for parts in product(["a", sep, sep[0]], repeat=n)
    ]
    assert evaluate(text.split_fields("x", sep), lines) == [
        split_in_python(line) for line in lines
    ]
    assert evaluate(text.split_fields("x", sep), [None]) == [None]


def test_tokenize_drops_empty_tokens(check):
    check(
        text.tokenize("x"),
        {" 1\t\t2\f3 ": ["1", "2", "3"], "": [], "a\xa0b": ["a\xa0b"]},
    )
    check(
        text.tokenize("x", "|"),
        {"6|D30||temp": ["6", "D30", "temp"], "| |": [" "], None: None},
    )


def test_trim_field_strips_control_characters_but_not_unicode_spaces(check):
    cases = {
        "\x00\t a b\r": "a b",
        "\xa0a ": "\xa0a",
        " 𝓋": "𝓋",
        "é": "é",
        "  ": "",
        "": "",
    }
    check(text.trim_field("x"), cases)


def test_join_fields_renders_null_as_empty_field(check):
    check(
        text.join_fields([lit(1), "x", lit(2.5)], "|"), {None: "1||2.5", "a": "1|a|2.5"}
    )


def test_parse_integer_accepts_only_in_range_ascii_digits_with_optional_sign(check):
    invalid = [" 1", "1 ", "1.0", "", "+", "٣", "1\n", "1\u0085", "2147483648"]
    valid = {"+7": 7, "-007": -7, "0" * 30 + "1": 1, "-2147483648": -(2**31)}
    check(numbers.parse_number("x", "int"), valid | dict.fromkeys(invalid))
    check(
        numbers.parse_number("x", "bigint"),
        {str(2**63 - 1): 2**63 - 1, str(2**63): None},
    )


def test_parse_double_accepts_only_finite_ascii_decimals(check):
    invalid = ["NaN", "Infinity", "inf", "1e999", "1d", "0x1p3", ".", "e5", "1e", " 1"]
    valid = {"-1.5": -1.5, "+.5": 0.5, "5.": 5.0, "45e-1": 4.5, "2E3": 2000.0}
    check(numbers.parse_number("x", "double"), valid | dict.fromkeys(invalid))


def test_round_half_up_rounds_ties_towards_positive_infinity(check):
    cases = {
        4.25: 4.3,
        -0.25: -0.2,
        4.24: 4.2,
        1e300: 1e300,
        math.inf: math.inf,
        None: None,
    }
    check(numbers.round_half_up("x", 1), cases, "double")


def test_percentages_are_truncated_in_double_arithmetic(check):
    check(numbers.truncated_percent("x", lit(100)), {29: 28, 50: 50, 0: 0}, "int")
    check(numbers.truncated_percent(lit(2), "x"), {3: 66, 0: None}, "int")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_overflow_raises_regardless_of_ansi_mode(spark, evaluate, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        for expression in (numbers.checked_sum("x"), numbers.checked_product("x", "x")):
            with pytest.raises(PySparkException, match="overflow"):
                make_df(spark, [(2**62,), (2**62,)], "x bigint").select(
                    expression
                ).collect()
        assert evaluate(numbers.checked_sum("x"), [2**62, 2**61], "bigint") == [
            3 * 2**61
        ]


def test_parse_mdy_uses_literal_years_and_optional_zero_padding(check):
    valid = {
        "1/1/2015": date(2015, 1, 1),
        "02/29/2016": date(2016, 2, 29),
        "1/2/15": date(15, 1, 2),
    }
    invalid = [
        "2/30/2015",
        "2/29/1500",
        "1/1/0",
        "1/1/00",
        "1/1",
        "1/1/1/1",
        "1/1/12015",
        "+1/1/2015",
    ]
    check(
        dates.parse_mdy("x"),
        valid | {"10/10/1582": date(1582, 10, 10)} | dict.fromkeys(invalid),
    )


def test_weekdays_start_on_monday(check):
    labels_by_date = {
        date(2015, 1, 5 + n): name for n, name in enumerate(dates.WEEKDAYS)
    }
    check(
        dates.weekday_label("x"),
        labels_by_date | {date(2015, 1, 1): "THR", None: None},
        "date",
    )
    with pytest.raises(ValueError, match="7 labels"):
        dates.weekday_label("x", ["MON"])


def test_vector_expressions(evaluate):
    arrays = [[3.0, 4.0], [3.0], [None, 1.0], [math.inf, 1.0], None]
    distance = vectors.euclidean_distance("x", vectors.vector_literal([0, 0]))
    assert evaluate(distance, arrays, "array<double>") == [
        5.0,
        None,
        None,
        math.inf,
        None,
    ]
    is_complete = evaluate(vectors.is_complete("x", 2), arrays, "array<double>")
    assert is_complete == [True, False, False, False, None]
    for values in ([], [0.1 + 0.2, 5e-324, -math.inf]):
        assert evaluate(vectors.vector_literal(values), [""]) == [values]


def test_label_is_parsed_from_file_name_prefix(check):
    valid = {"7_12.txt": 7, "007.a_b": 7, "3": 3, "123456789_": 123456789}
    invalid = ["notes_1.txt", "_1", "1a_2", "1234567890_1", "-1_2", "3\n"]
    check(bitmaps.label_from_name("x"), valid | dict.fromkeys(invalid))


def test_grid_to_vector_uses_row_major_order(check):
    valid = ["012\n349", "012\r\n349\r\n", "012x\r777\n3499\n555"]
    invalid = ["012\n34", "012\r349", "\n012\n349", "012\nx49\n349", ""]
    cases = dict.fromkeys(valid, [0, 1, 2, 3, 4, 9]) | dict.fromkeys(invalid)
    check(bitmaps.grid_to_vector("x", height=2, width=3), cases)
