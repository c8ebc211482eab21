"""Tests for bounded sampling of training data and the classifier optimiser."""

import numpy as np

from tallymill.llm.fitting import sample_labelled_texts, minimise
from tests.helpers import make_df
from tests.llm.texts import numbered

LABELS_SCHEMA = "doc_id bigint, label int"


def draw_labelled_sample(
    docs_df, labels_df, max_rows=1000, max_bytes=10**6, balanced=False
):
    options = {"max_rows": max_rows, "max_bytes": max_bytes, "balanced": balanced}
    return sample_labelled_texts(
        docs_df, labels_df, "label", key="doc_id", text="text", **options
    )


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs_df = numbered(spark, [f"text {i:05}" for i in range(2000)])
    labels_df = make_df(
        spark, [(i, int(i % 20 == 0)) for i in range(2000)], LABELS_SCHEMA
    )
    sample = draw_labelled_sample(docs_df, labels_df, max_rows=100, balanced=True)
    assert sample.class_rows == (1900, 100)
    assert 80 <= len(sample.labels) <= 100 and 35 <= sample.labels.sum() <= 65
    repartitioned_sample = draw_labelled_sample(
        docs_df.repartition(3), labels_df.repartition(5), max_rows=100, balanced=True
    )
    assert repartitioned_sample.texts == sample.texts
    assert len(draw_labelled_sample(docs_df, labels_df, max_bytes=305).texts) == 30


def test_sample_excludes_invalid_labels_and_deduplicates_texts(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (3, None),
        (4, "both"),
        (5, "c"),
        (6, "d"),
        (None, "e"),
    ]
    labels = [
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
        (4, 1),
        (5, None),
        (6, 7),
        (None, 1),
        (9, 1),
    ]
    sample = draw_labelled_sample(
        make_df(spark, rows, "doc_id bigint, text string"),
        make_df(spark, labels, LABELS_SCHEMA),
    )
    assert sorted(zip(sample.texts.to_pylist(), sample.labels)) == [("", 0), ("a", 1)]


def test_optimiser_converges_on_ill_conditioned_quadratic():
    scales = np.logspace(0, 3, 8)
    optimum = np.arange(8.0)

    def compute_loss_and_gradient(point):
        return scales @ (point - optimum) ** 2, 2 * scales * (point - optimum)

    assert np.allclose(
        minimise(compute_loss_and_gradient, np.zeros(8), 200, 1e-14), optimum, atol=1e-4
    )
