"""Contract tests for row-wise operators on edge-case rows and tables."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallymill.llm.bpe import decode_tokens, encode_texts
from tallymill.llm.decontamination import find_leaks, remove_leaks
from tallymill.llm.licences import scan_licences
from tallymill.llm.quality import fit_quality_model, score_quality
from tallymill.llm.queries import load_default_vocabulary
from tallymill.llm.repetition import apply_repetition_rules
from tallymill.llm.secret_scan import redact_secrets, scan_secrets
from tallymill.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from tests.helpers import make_df, get_query_plan, count_shuffles
from tests.llm.texts import EDGE_CASE_TEXTS, numbered, prose

NATIVE_OPERATIONS = ["scan_secrets", "redact_secrets", "scan_licences"]
OTHER_OPERATIONS = [
    "quality",
    "toxicity",
    "drop_toxic",
    "tokens",
    "find_leaks",
    "remove_leaks",
    "repetition",
]


@pytest.fixture(scope="module")
def operators(spark):
    labels_df = make_df(spark, [(0, 1), (1, 0)], "doc_id bigint, quality int")
    quality_model = fit_quality_model(
        numbered(spark, [prose(50), "$$$ " * 50]), labels_df
    )
    toxicity_model = ToxicityModel(np.ones(1, np.uint64), np.ones(1), -3.0)
    vocabulary = load_default_vocabulary()
    items_df = make_df(
        spark, [(1, "a passage that no text holds")], "item_id bigint, text string"
    )
    return {
        "scan_secrets": scan_secrets,
        "redact_secrets": redact_secrets,
        "scan_licences": scan_licences,
        "quality": lambda df: score_quality(df, quality_model),
        "toxicity": lambda df: score_toxicity(df, toxicity_model),
        "drop_toxic": lambda df: drop_toxic(df, toxicity_model),
        "tokens": lambda df: decode_tokens(encode_texts(df, vocabulary), vocabulary),
        "find_leaks": lambda df: find_leaks(df, items_df),
        "remove_leaks": lambda df: remove_leaks(df, items_df),
        "repetition": apply_repetition_rules,
    }


@pytest.fixture(params=NATIVE_OPERATIONS + OTHER_OPERATIONS)
def operator(request, operators):
    return operators[request.param]


def test_preserves_rows_with_null_ids_duplicates_and_long_texts(spark, operator):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] * 2 + [(1, prose(200_000))]
    result = (
        operator(make_df(spark, rows, "doc_id bigint, text string"))
        .toArrow()
        .to_pylist()
    )
    assert [(row["doc_id"], row.pop("text")) for row in result] == rows
    assert result[: len(EDGE_CASE_TEXTS)] == result[len(EDGE_CASE_TEXTS) : -1]
    assert result[EDGE_CASE_TEXTS.index(None)] == result[EDGE_CASE_TEXTS.index("")]


def test_empty_input_returns_no_rows(spark, operator):
    assert operator(numbered(spark, [])).collect() == []


def test_overwrites_output_columns_and_preserves_other_columns(spark, operator):
    docs_df = numbered(spark, [prose(30)])
    expected = operator(docs_df).first().asDict()
    output_columns = [name.upper() for name in expected if name not in docs_df.columns]
    extra_columns = [
        "_fields",
        "_found",
        "_digest",
        "_cleaned",
        "row",
        "start",
        "x",
        "a.b",
        "c`d",
    ]
    wide_df = docs_df.select(
        "*", *(lit("mine").alias(name) for name in output_columns + extra_columns)
    )
    assert operator(wide_df).first().asDict() == expected | dict.fromkeys(
        extra_columns, "mine"
    )


def test_operator_does_not_shuffle(spark, operator):
    assert count_shuffles(operator(numbered(spark, ["text"]))) == 0


@pytest.mark.parametrize("name", NATIVE_OPERATIONS)
def test_native_operators_use_no_python_udfs(spark, operators, name):
    assert "Python" not in get_query_plan(operators[name](numbered(spark, ["text"])))


def test_drop_toxic_evaluates_scoring_udf_once(spark, operators):
    assert (
        get_query_plan(operators["drop_toxic"](numbered(spark, ["text"]))).count(
            "EvalPython"
        )
        == 1
    )
