"""Tests for the document-to-token pipeline. The credential in the test data is fake."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallymill.llm.bpe import decode_tokens
from tallymill.llm.decontamination import LeakThresholds
from tallymill.llm.queries import load_default_vocabulary
from tallymill.plans.scratch import materialize
from tests.helpers import make_df
from tests.llm.brute_force import (
    compute_simhash,
    known_secrets,
    measure_contamination,
    find_connected_components,
)
from tests.llm.texts import DOCUMENTS_SCHEMA, prose

EXTRA_COLUMNS = [
    "score",
    "row",
    "fingerprint",
    "key",
    "n_hit",
    "secrets",
    "_length",
    "_fields",
]


@pytest.fixture(scope="module")
def items(sample_dir) -> list[tuple]:
    return list(
        zip(*pq.read_table(f"{sample_dir}/benchmark.parquet").to_pydict().values())
    )


def test_each_stage_removes_expected_content(spark, sample_dir, items):
    clean_text = prose(100_000)
    leaked_text = items[0][1]
    texts = [
        (1, clean_text),
        (1, clean_text),
        (2, f"{clean_text} Nearly."),
        (3, f"{prose(5000, 1)} You stupid, worthless idiot. {prose(5000, 2)}"),
        (4, f"{prose(300, 3)} {leaked_text}"),
        (5, leaked_text),
        (6, f"{prose(50, 4)} password = 'correct-horse-42'"),
        (7, None),
        (8, ""),
        (None, prose(50, 5)),
    ]
    rows = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in texts
    ]
    docs_df = make_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(EXTRA_COLUMNS, lit("mine"))
    )
    input_columns, ids_by_stage = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        ids_by_stage.append(
            sorted(row.doc_id or 0 for row in docs_df.select("doc_id").collect())
        )
    assert ids_by_stage == [
        [0, 1, 1, 2, 4, 5, 6, 7, 8],
        [0, 1, 4, 5, 6, 7],
        *[[0, 1, 4, 6, 7]] * 3,
    ]

    output_by_id = {
        row.doc_id: row
        for row in decode_tokens(docs_df, load_default_vocabulary()).collect()
    }
    assert output_by_id[1].decoded == clean_text
    assert output_by_id[4].decoded.rstrip(".") == f"{prose(300, 3)} …"
    assert output_by_id[6].decoded.endswith("password = '[REDACTED]'")
    assert all(len(row.decoded) == (row.n_chars or 0) for row in output_by_id.values())
    assert {row[name] for row in output_by_id.values() for name in EXTRA_COLUMNS} == {
        "mine"
    }


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, sample_dir, stage):
    assert (
        stage(spark, make_df(spark, [], DOCUMENTS_SCHEMA), sample_dir).collect() == []
    )


def test_output_has_no_duplicates_leaks_or_secrets(spark, corpus_dir, corpus, items):
    result_df = decode_tokens(
        corpus_pipeline.run(spark, corpus_dir), load_default_vocabulary()
    )
    texts = dict(result_df.select("doc_id", "decoded").collect())
    assert 0.7 * len(corpus) < len(texts) < len(corpus)
    component_ids = find_connected_components(
        {doc_id: compute_simhash(corpus[doc_id]) for doc_id in texts}, 4
    )
    assert all(doc_id == component_id for doc_id, component_id in component_ids.items())
    assert not any(map(known_secrets, texts.values()))
    assert (
        measure_contamination(
            " … ".join(texts.values()), items, LeakThresholds().window
        )[1]
        == 0
    )
