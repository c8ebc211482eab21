"""Find and mask credentials, by their form and their randomness, with built-in functions only."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    sort_array,
    struct,
    transform,
)

from tallymill.llm.arrays import find_all, let, replace_spans
from tallymill.llm.randomness import run_randomness_tests, filter_significant
from tallymill.llm.rows import add_fields, quoted_col, clean_text_col


class SecretPattern(NamedTuple):
    """A pattern whose match is a finding if its last ``group``, the secret, is long enough."""

    kind: str
    pattern: str
    group: int
    min_length: int


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    SecretPattern("hex", r"[0-9a-f]{16,}", 0, 16),
)

# The kind of a finding that has no known form, but is too random to have been written.
RANDOM_KIND = "random"

_KINDS = [*(form.kind for form in SECRET_PATTERNS), RANDOM_KIND]


def scan_secrets(
    docs: DataFrame,
    text: str = "text",
    min_length: int = 16,
    false_discovery_rate: float = 0.01,
) -> DataFrame:
    """Add ``secrets``, each text's findings in order of their start and then of their kind.

    A finding has a ``kind`` and the ``start`` and ``end`` of its match, in code points. The secret
    itself begins at ``secret_start``, which for an assignment is after its name. Findings of one
    kind never overlap, but those of different kinds may.

    Every run of ``min_length`` or more base64 characters takes the tests of ``randomness``, and the
    false discovery rate is controlled among the runs of each text. A finding thus never depends on
    other rows. A null or empty text has none, and an input column named ``secrets`` is replaced.
    """
    found = let(
        clean_text_col(text),
        lambda valid: _collect_findings(valid, min_length, false_discovery_rate),
    )
    return add_fields(docs, struct(found.alias("secrets")))


def redact_secrets(
    docs: DataFrame,
    text: str = "text",
    mask: str = "[REDACTED]",
    min_length: int = 16,
    false_discovery_rate: float = 0.01,
) -> DataFrame:
    """Put ``mask`` in place of the secrets that ``scan_secrets`` finds. No column is added.

    Secrets that overlap become one mask. A text without any, null included, stays as it is.
    """

    def redact(valid: Column) -> Column:
        spans = transform(
            _collect_findings(valid, min_length, false_discovery_rate),
            lambda found: struct(
                found["secret_start"].alias("start"), found["end"].alias("end")
            ),
        )
        return replace_spans(valid, sort_array(spans), mask)

    redacted = coalesce(let(clean_text_col(text), redact), quoted_col(text))
    return docs.withColumn(text, explode(array(redacted)))


def _collect_findings(text: Column, min_length: int, rate: float) -> Column:
    if min_length < 2 or not 0 < rate < 1:
        raise ValueError("min_length must be at least 2, and the rate between 0 and 1")
    found = concat(
        *(_find_pattern_matches(text, form) for form in SECRET_PATTERNS),
        _find_random_tokens(text, min_length, rate),
    )
    return transform(
        sort_array(found), lambda finding: finding.dropFields("precedence")
    )


def _find_pattern_matches(text: Column, form: SecretPattern) -> Column:
    def describe(match: Column) -> Column:
        secret = regexp_extract(match["matched"], form.pattern, form.group)
        return _build_finding(form.kind, match, match["end"] - length(secret))

    found = transform(find_all(text, form.pattern), describe)
    return F.filter(
        found, lambda one: one["end"] - one["secret_start"] >= form.min_length
    )


def _find_random_tokens(text: Column, min_length: int, rate: float) -> Column:
    tokens = find_all(text, f"[A-Za-z0-9+/_-]{{{min_length},}}")
    tested = transform(
        tokens,
        lambda t: t.withField("p_value", run_randomness_tests(t["matched"])["p_value"]),
    )
    return transform(
        filter_significant(tested, rate),
        lambda t: _build_finding(RANDOM_KIND, t, t["start"]),
    )


def _build_finding(kind: str, match: Column, secret_start: Column) -> Column:
    return struct(
        match["start"].alias("start"),
        lit(_KINDS.index(kind)).alias("precedence"),
        match["end"].alias("end"),
        lit(kind).alias("kind"),
        secret_start.alias("secret_start"),
    )
