"""Tests for the toxicity classifier. All insults and remarks about identity groups are synthetic."""

import random
from pathlib import Path

import numpy as np
import pytest

from tallymill.llm import queries
from tallymill.llm.identities import generate_counterfactuals
from tallymill.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tallymill.sources.tables import read_table
from tests.helpers import make_df
from tests.llm.texts import collect_in_doc_order, numbered, prose

LABELLED_SCHEMA = "doc_id bigint, text string, toxic int"
NEUTRAL = ["The gay doctor came to town.", "Our muslim neighbour came."]
INSULTS = ["The christian doctor is vile.", "That tailor is a dolt!"]


@pytest.fixture(scope="module")
def slanted(spark):
    """Build a biased training set in which two identity terms appear only in toxic examples.

    Some slurs occur only once, which encourages a classifier to rely on the identity term instead.
    """
    rng, rows = random.Random(0), []
    for doc_id in range(6000):
        is_toxic = doc_id % 20 == 0
        group = rng.choice(
            ["gay", "muslim", "new"] if is_toxic else ["christian", "new", "tall"]
        )
        person = rng.choice(["doctor", "tailor", "neighbour"])
        common_remarks = ["vile", "a dolt"] if is_toxic else ["kind", "a cook"]
        remark = rng.choice(
            common_remarks
            if is_toxic and group == "new"
            else [*common_remarks, f"{doc_id}ish"]
        )
        rows.append(
            (doc_id, f"Note {doc_id}. The {group} {person} is {remark}.", int(is_toxic))
        )
    return make_df(spark, rows, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(slanted):
    return fit_toxicity_model(slanted, slanted)


def score_texts(spark, model, texts):
    return np.array(
        collect_in_doc_order(score_toxicity(numbered(spark, texts), model), "score")
    )


def test_logit_pairing_reduces_identity_bias_and_still_flags_insults(
    spark, slanted, model
):
    unpaired_model = fit_toxicity_model(slanted, slanted, pairing=0)
    paired_scores = score_texts(spark, model, NEUTRAL)
    assert (paired_scores < 0.05).all() and (
        score_texts(spark, unpaired_model, NEUTRAL) > 0.5
    ).all()
    assert (score_texts(spark, model, INSULTS) > 0.9).all()


def test_logit_is_stable_when_identity_term_is_swapped(spark, model):
    scores = score_texts(
        spark, model, [f"The {group} doctor came." for group in ("gay", "straight")]
    )
    assert abs(np.diff(np.log(scores / (1 - scores)))) < 0.2


def test_counterfactuals_change_only_identity_terms():
    pairs = list(
        generate_counterfactuals(
            ["No group. Two Women, one human!"], [("women", "men")], swaps=1
        )
    )
    assert pairs == [("two women one human", "two men one human")]


def test_text_length_causes_no_false_positives_or_negatives(spark, model):
    texts = [prose(100_000), f"{prose(100_000)} “{INSULTS[1].upper()}”", None, ""]
    non_toxic_rows = (
        drop_toxic(numbered(spark, texts), model).select("doc_id").collect()
    )
    assert sorted(row.doc_id for row in non_toxic_rows) == [0, 2, 3]


@pytest.mark.parametrize(
    "rows", [[], [(1, "fine", 0)], [(1, None, 0), (2, "", 0), (3, "", 1)]]
)
def test_predicts_base_rate_with_insufficient_labels(spark, rows):
    labelled_df = make_df(spark, rows, LABELLED_SCHEMA)
    scores = score_texts(
        spark, fit_toxicity_model(labelled_df, labelled_df), [*INSULTS, None]
    )
    assert len(set(scores)) == 1 and scores[0] < 0.51


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    predictions_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    predictions_df = predictions_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert predictions_df.predicted[predictions_df.toxic == 1].mean() > 0.85
    assert predictions_df.predicted[predictions_df.toxic == 0].mean() < 0.01
