"""Tests for licence detection using the Dice coefficient."""

import random
import re
import textwrap
from itertools import pairwise

import pytest

from tallymill.llm import queries
from tallymill.llm.licence_templates import FULL_TEXTS, TEMPLATES, LicenceTemplate
from tallymill.llm.licences import scan_licences
from tests.helpers import assert_same_rows
from tests.llm.texts import collect_in_doc_order, numbered, prose


def detect_licence_scores(spark, texts, **options) -> list[dict[str, float]]:
    matches = collect_in_doc_order(
        scan_licences(numbered(spark, texts), **options), "licences"
    )
    return [
        {match["licence"]: match["dice"] for match in doc_matches}
        for doc_matches in matches
    ]


def dice_coefficient(first: str, second: str) -> float:
    word_lists = (
        re.findall(r"\b(?!(?:a|an|the)\b)[^\W_]+", text.lower())
        for text in (first, second)
    )
    a, b = (set(pairwise(words)) for words in word_lists)
    return 2 * len(a & b) / (len(a) + len(b))


def test_detects_every_template_when_rewrapped_and_embedded(spark):
    wrapper = textwrap.TextWrapper(40, " * ", " * ", break_long_words=False)
    comments = [wrapper.fill(template.text.upper()) for template in TEMPLATES]
    prefix, suffix = prose(100), prose(100, seed=1)
    results = detect_licence_scores(
        spark, [f"{prefix}\n{comment}\n{suffix}" for comment in comments]
    )
    assert results == [{template.licence: 1.0} for template in TEMPLATES]


def test_edited_texts_match_template_with_highest_dice_score(spark):
    rng, texts = random.Random(0), []
    templates = [LicenceTemplate(t.licence, t.text) for t in FULL_TEXTS[:5]]
    for template in templates * 8:
        words = template.text.split()
        for i in rng.sample(range(5, len(words) - 5), len(words) // 16):
            words[i] = rng.choice(["", "zorp", f"{words[i]} quux"])
        texts.append(" ".join(words))
    for text, result in zip(
        texts, detect_licence_scores(spark, texts, templates=templates)
    ):
        best_match = max(
            templates, key=lambda template: dice_coefficient(text, template.text)
        )
        assert result == {
            best_match.licence: pytest.approx(dice_coefficient(text, best_match.text))
        }


def test_size_filter_keeps_match_at_exact_threshold(spark):
    texts = ["w0 w1 w2 w3 w4", "w0 w1 w2 w3"]
    template = LicenceTemplate("X", "w0 w1 w2 w3 w4 w5 w6")
    assert detect_licence_scores(spark, texts, templates=[template]) == [{"X": 0.8}, {}]


def test_breaks_ties_by_licence_name(spark):
    templates = [LicenceTemplate(name, "use this freely") for name in "BAC"]
    assert detect_licence_scores(spark, ["Use this freely."], templates=templates) == [
        {"A": 1.0}
    ]


def test_distinguishes_licence_names_and_versions(spark):
    cases = {
        "This work is licensed under the Zorp License.": set(),
        "She studied at MIT, and has a driving licence.": set(),
        "Released under the GNU General Public Licence, version 2": {"GPL-2.0"},
        "All rights reserved. Available under CC BY-NC-SA 4.0.": {
            "LicenseRef-All-Rights-Reserved",
            "CC-BY-NC-SA-4.0",
        },
        f"{prose(200_000)} Licensed under the MIT license": {"MIT"},
        "Released under the ISC License. Zorp.\n" * 5000: {"ISC"},
    }
    assert [set(result) for result in detect_licence_scores(spark, cases)] == list(
        cases.values()
    )


def test_licence_report_finds_notices_in_corpus(spark, corpus_dir, corpus):
    licence_by_marker = {
        "Apache License": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "Public License, version 3": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "MIT License": "MIT",
    }
    expected = [
        (
            doc_id,
            ",".join(
                licence
                for marker, licence in licence_by_marker.items()
                if marker in (text or "")
            ),
        )
        for doc_id, text in corpus.items()
    ]
    report_df = queries.licence_findings(spark, corpus_dir)
    assert_same_rows(report_df.select("doc_id", "all_licences"), expected)


@pytest.mark.parametrize("templates", [[], [LicenceTemplate("X", "word")]])
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError):
        scan_licences(numbered(spark, []), templates)
