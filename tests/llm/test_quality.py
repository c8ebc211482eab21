"""Tests for the conditional random field (CRF) and quality scores based on its marginals."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallymill.llm import queries
from tallymill.llm.chain_crf import ChainModel, fit_chain_model, forward_backward
from tallymill.llm.quality import fit_quality_model, score_quality
from tallymill.sources.tables import read_table
from tests.helpers import assert_same_rows, make_df
from tests.llm.texts import collect_in_doc_order, numbered


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_quality_model(
        *(read_table(spark, sample_dir, t) for t in ("documents", "labels"))
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    chain_lengths = [1, 7, 2, 1, 9]
    model = ChainModel(rng.normal(size=(4, 3)), rng.normal(size=(3, 2)))
    features = rng.normal(size=(sum(chain_lengths), 4))
    is_first = np.concatenate([np.arange(length) == 0 for length in chain_lengths])
    expected, log_normaliser = [], 0
    for chain in np.split(features, np.cumsum(chain_lengths)[:-1]):
        current_scores, prev_scores, next_scores = (chain @ model.weights).T
        unary_scores = (
            current_scores
            + np.append(0, prev_scores[:-1])
            + np.append(next_scores[1:], 0)
        )
        paths = np.array(list(product((0, 1), repeat=len(chain))))
        prev_labels = np.insert(paths[:, :-1], 0, 2, axis=1)
        weights = np.exp(
            paths @ unary_scores + model.transitions[prev_labels, paths].sum(axis=1)
        )
        expected.extend(weights @ paths / weights.sum())
        log_normaliser += np.log(weights.sum())
    assert model.marginals(features, is_first) == pytest.approx(expected)
    actual_log_normaliser = forward_backward(
        model.log_potentials(features, is_first), is_first
    )[1]
    assert actual_log_normaliser == pytest.approx(log_normaliser)


@pytest.mark.parametrize("shift", [1, -1])
def test_crf_learns_labels_from_neighbour_features_only(shift):
    features = np.random.default_rng(1).normal(size=(500, 1))
    labels = np.roll(features[:, 0] > 0, shift).astype(int)
    is_first = np.arange(500) == 0
    model = fit_chain_model(features, is_first, labels, 0.1, 100)
    assert np.mean((model.marginals(features, is_first) > 0.5) == labels) > 0.97


def test_flags_low_quality_lines_and_weights_scores_by_length(spark, model, corpus):
    good_lines = corpus[1].split("\n")[:2]
    bad_line = " ".join(word + "$$$" for word in corpus[2].split()[:40])
    lines = [good_lines[0], "", bad_line, good_lines[1]]
    row = score_quality(numbered(spark, ["\n".join(lines)]), model).first()
    assert [p if p is None else p > 0.5 for p in row.line_scores] == [
        True,
        None,
        False,
        True,
    ]
    weighted_sum = sum((p or 0) * len(line) for p, line in zip(row.line_scores, lines))
    assert (
        row.score == pytest.approx(weighted_sum / sum(map(len, lines)))
        and row.n_bad_lines == 1
    )


def test_scores_are_zero_for_blank_texts_and_finite_for_long_texts(spark, model):
    texts = [None, "", " \n ", "$$$ !!\n" * 200_000]
    *blank_scores, long_text_score = collect_in_doc_order(
        score_quality(numbered(spark, texts), model), "score"
    )
    assert blank_scores == [0, 0, 0] and 0 <= long_text_score < 0.3


def test_model_fitted_without_labels_scores_one_half(spark):
    docs_df = numbered(spark, ["Some\nlines"])
    model = fit_quality_model(docs_df, make_df(spark, [], "doc_id bigint, quality int"))
    assert collect_in_doc_order(score_quality(docs_df, model), "score") == [0.5]


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    scores_df = queries.quality_scores(spark, sample_dir).filter("held_out")
    predictions = scores_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    assert (
        len(predictions) > 50
        and np.mean([row.predicted == row.quality for row in predictions]) > 0.97
    )


@pytest.mark.parametrize(
    ("query", "fold"),
    [
        (queries.quality_scores, queries.QUALITY_FOLD),
        (queries.toxicity_scores, queries.TOXICITY_FOLD),
    ],
)
def test_scores_ignore_held_out_labels_and_metadata(
    spark, sample_dir, tmp_path, query, fold
):
    flipped_labels = {
        name: when(fold.held_out(), 1 - col(name)).otherwise(col(name))
        for name in ("quality", "toxic")
    }
    labels_df = read_table(spark, sample_dir, "labels").withColumns(flipped_labels)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = (
        read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(query(spark, str(tmp_path)), query(spark, sample_dir))
