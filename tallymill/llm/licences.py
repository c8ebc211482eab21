"""Detect licence texts and notices by word bigram Dice coefficient, using only Spark built-ins.

Candidate passages are runs of bigrams that occur in any template. They are extracted both as
contiguous runs and with gaps allowed, to tolerate edits. A licence is therefore detected anywhere
in a long text, regardless of line wrapping or comment markers.

A passage and a template can only reach a coefficient t if their bigram counts are within a factor
of (2 - t) / t of each other. Templates outside these bounds are pruned before comparison.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    col,
    concat,
    exists,
    flatten,
    forall,
    from_json,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallymill.llm.arrays import find_all, let
from tallymill.llm.licence_templates import TEMPLATES, LicenceTemplate
from tallymill.llm.rows import add_fields, clean_text_col
from tallymill.plans.shaping import create_local_df

# Templates are embedded in the query plan, so their total size is capped.
_MAX_TEMPLATE_CHARACTERS = 8 << 20

# Maximum consecutive unknown bigrams in a passage, for no edits, an edited word or an edited clause.
_GAPS = (0, 2, 12)

_ARTICLES = ("a", "an", "the")
_SPELLINGS = {"licence": "license", "https:": "http:"}
_COMPILED_SCHEMA = (
    "array<struct<licence: string, bigrams: array<bigint>, required: array<bigint>>>"
)


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    threshold: float = 0.8,
    text: str = "text",
) -> DataFrame:
    """Add a ``licences`` array with each matched ``licence`` and its ``dice`` score, best first.

    Matching ignores case, punctuation, articles and the spelling of "licence". Overlapping matches
    are resolved by the highest count of shared minus unshared bigrams, with ties broken by name.
    Null or empty texts have no licences. An existing ``licences`` column is overwritten.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    compiled = _compile_templates(docs.sparkSession, templates)
    catalogue = from_json(
        lit(json.dumps([row.asDict() for row in compiled])), _COMPILED_SCHEMA
    )
    known_bigrams = sorted({bigram for row in compiled for bigram in row.bigrams})
    min_ratio = threshold / (2 - threshold) - 1e-9
    min_bigrams = min_ratio * min(len(row.bigrams) for row in compiled)

    def find_matches(words: Column, bigrams: Column) -> Column:
        def match_passage(passage: Column) -> Column:
            passage_words = _distinct_between(words, passage["start"], passage["end"])
            passage_bigrams = _distinct_between(
                bigrams, passage["start"], passage["end"] - 1
            )
            enriched = passage.withField("words", passage_words).withField(
                "bigrams", passage_bigrams
            )
            return let(
                enriched,
                lambda p: _match_best_template(p, catalogue, threshold, min_ratio),
            )

        flags = transform(
            bigrams, lambda bigram: when(bigram.isin(known_bigrams), "1").otherwise("0")
        )
        passages = let(
            array_join(flags, ""),
            lambda mask: _find_candidate_passages(mask, min_bigrams),
        )
        return _drop_conflicting_matches(flatten(transform(passages, match_passage)))

    matches = let(
        _hash_words(clean_text_col(text)),
        lambda w: let(_hash_bigrams(w), lambda b: find_matches(w, b)),
    )
    return add_fields(docs, struct(matches.alias("licences")))


def _compile_templates(
    spark: SparkSession, templates: Sequence[LicenceTemplate]
) -> list[Row]:
    """Normalise and hash the templates with the same expressions used for the documents."""
    if (
        not 0
        < sum(len(template.text) for template in templates)
        <= _MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"templates must hold from 1 to {_MAX_TEMPLATE_CHARACTERS} characters"
        )
    columns = dict(zip(LicenceTemplate._fields, zip(*templates)))
    templates_df = create_local_df(
        spark, columns, "licence string, text string, required string"
    )
    compiled = templates_df.select(
        "licence",
        array_distinct(let(_hash_words(col("text")), _hash_bigrams)).alias("bigrams"),
        _hash_words(col("required")).alias("required"),
    ).collect()
    if not all(row.bigrams for row in compiled):
        raise ValueError("every template needs at least two words")
    return compiled


def _hash_words(text: Column) -> Column:
    """Normalise and tokenise a text, returning the hash of each word."""
    text = lower(text)
    for variant, canonical in _SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    words = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
    return transform(
        F.filter(words, lambda w: ~w.isin(*_ARTICLES)), lambda w: xxhash64(w)
    )


def _hash_bigrams(words: Column) -> Column:
    num_bigrams = greatest(F.size(words) - 1, lit(0))
    first_words = F.slice(words, 1, num_bigrams)
    second_words = F.slice(words, 2, num_bigrams)
    return zip_with(
        first_words, second_words, lambda first, second: xxhash64(first, second)
    )


def _find_candidate_passages(mask: Column, min_bigrams: float) -> Column:
    """Return the ``start`` and ``end`` of each span with at least ``min_bigrams`` known bigrams."""
    spans = concat(*(find_all(mask, f"1[01]*?(?=0{{{gap + 1}}}|0*$)") for gap in _GAPS))

    def has_enough_bigrams(span: Column) -> Column:
        return length(replace(span["matched"], lit("0"))) >= min_bigrams

    candidates = F.filter(spans, has_enough_bigrams)
    return when(mask.contains("1"), candidates).otherwise(array())


def _distinct_between(values: Column, first: Column, last: Column) -> Column:
    return array_distinct(transform(sequence(first, last), lambda i: values[i]))


def _match_best_template(
    passage: Column, catalogue: Column, threshold: float, min_ratio: float
) -> Column:
    """Return an array with the passage's best match, if any. Match structs sort best first."""
    size = F.size(passage["bigrams"])

    def is_candidate(template: Column) -> Column:
        in_bounds = F.size(template["bigrams"]).between(
            size * min_ratio, size / min_ratio
        )
        words = passage["words"]
        return in_bounds & forall(
            template["required"], lambda w: array_contains(words, w)
        )

    def score_template(template: Column) -> Column:
        total_size = size + F.size(template["bigrams"])
        return let(
            F.size(array_intersect(passage["bigrams"], template["bigrams"])),
            lambda num_shared: struct(
                (total_size - 3 * num_shared).alias("misfit"),
                template["licence"].alias("licence"),
                (2 * num_shared / total_size).alias("dice"),
                passage["start"].alias("start"),
                passage["end"].alias("end"),
            ),
        )

    matches = transform(F.filter(catalogue, is_candidate), score_template)
    return F.slice(
        sort_array(F.filter(matches, lambda m: m["dice"] >= threshold)), 1, 1
    )


def _drop_conflicting_matches(matches: Column) -> Column:
    """Greedily select the best matches, skipping duplicate licences and overlapping spans."""

    def append_if_no_conflict(acc: Column, match: Column) -> Column:
        def conflicts_with(other: Column) -> Column:
            overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
            return overlaps | (other["licence"] == match["licence"])

        return when(exists(acc, conflicts_with), acc).otherwise(
            concat(acc, array(match))
        )

    selected = let(
        sort_array(matches),
        lambda m: aggregate(m, F.slice(m, 1, 0), append_if_no_conflict),
    )
    return transform(selected, lambda match: match.dropFields("misfit", "start", "end"))
