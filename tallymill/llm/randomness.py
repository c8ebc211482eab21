"""Statistical tests, as column expressions, that distinguish random strings from natural text.

A token's encoding is inferred as the smallest alphabet containing its characters. Three tests then
measure, in standard deviations, how far the token is from a uniform sample of that alphabet: a
chi-squared test of its symbol counts, a runs test of its character classes, and serial correlation.

Passing these tests means little when a token is short, so the null hypothesis is that the token is
natural text: the p-value is the probability that natural text of this length and alphabet looks at
least as random. It can only be small when the token is long enough for the tests to have power.
"""

import re
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    cbrt,
    coalesce,
    exp,
    hypot,
    least,
    length,
    lit,
    log,
    position,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tallymill.llm.arrays import let, array_sum

# The character classes of each encoding, smallest alphabet first.
ENCODINGS = {
    "decimal": (digits,),
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "lower_case": (ascii_lowercase,),
    "upper_case": (ascii_uppercase,),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "letters": (ascii_uppercase, ascii_lowercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits, "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits, "-_"),
    "mixed": (ascii_uppercase, ascii_lowercase, digits, "+/-_"),
}

# Conservative estimates for natural text: the index of coincidence (0.065 to 0.08 in European
# languages) and how often adjacent symbols differ in class (0.25 to 0.35 in camel or snake case).
_NATURAL_TEXT_COINCIDENCE = 0.055
_NATURAL_TEXT_CLASS_CHANGE_RATE = 0.3


def run_randomness_tests(token: Column) -> Column:
    """Run the randomness tests on a token of two or more characters from ``[A-Za-z0-9+/_-]``.

    Returns a struct with the ``encoding``, the z-scores ``uniformity``, ``runs`` and ``serial``
    (approximately standard normal for a random token), and the ``p_value`` under the null
    hypothesis of natural text.
    """

    def score_token(encoding: Column, symbols: Column) -> Column:
        n = size(symbols).cast("double")
        k = length(encoding["alphabet"]).cast("double")
        codes = transform(
            symbols, lambda symbol: position(symbol, encoding["alphabet"]) - 1
        )
        scores = let(
            codes,
            lambda codes: struct(
                encoding["name"].alias("encoding"),
                _uniformity_score(_index_of_coincidence(token, symbols, n), n, k).alias(
                    "uniformity"
                ),
                _runs_score(
                    _class_changes(codes, encoding) / (n - 1), n, encoding
                ).alias("runs"),
                _serial_correlation_score(codes, n, k).alias("serial"),
            ),
        )
        return let(
            scores, lambda s: s.withField("p_value", _p_value(s, n, k, encoding))
        )

    return let(
        _infer_encoding(token),
        lambda e: let(split(token, ""), lambda s: score_token(e, s)),
    )


def filter_significant(test_results: Column, false_discovery_rate: float) -> Column:
    """Keep the structs whose ``p_value`` is significant under weighted Benjamini-Hochberg.

    The expected fraction of false positives among them is at most ``false_discovery_rate``. Weights
    grow with the logarithm of ``end - start``, which allocates more of the error budget to longer
    tokens, where the tests have more power.
    """

    def weight(item: Column) -> Column:
        return log(item["end"] - item["start"])

    def apply_step_up(items: Column, step: Column) -> Column:
        sorted_p_values = sort_array(
            transform(items, lambda item: item["p_value"] / weight(item))
        )
        cutoff = array_max(
            F.filter(sorted_p_values, lambda p, index: p <= (index + 1) * step)
        )
        return let(
            cutoff,
            lambda c: F.filter(items, lambda item: item["p_value"] / weight(item) <= c),
        )

    def select_significant(items: Column) -> Column:
        step = try_divide(
            lit(false_discovery_rate), array_sum(transform(items, weight))
        )
        return let(step, lambda step: apply_step_up(items, step))

    return let(test_results, select_significant)


def _infer_encoding(token: Column) -> Column:
    """Return the first encoding that matches the token, with its expected test statistics."""
    branches = []
    for name, classes in ENCODINGS.items():
        alphabet = "".join(classes)
        p_same_pair, p_same_triple = (
            sum((len(c) / len(alphabet)) ** p for c in classes) for p in (2, 3)
        )
        variance = p_same_pair - 3 * p_same_pair**2 + 2 * p_same_triple
        # Fewer letters mean a higher index of coincidence. Human-written digits look uniform.
        n_letters = len(set(alphabet.lower()) & set(ascii_lowercase))
        natural_coincidence = (
            _NATURAL_TEXT_COINCIDENCE * 26 / n_letters
            if n_letters
            else 1 / len(alphabet)
        )
        class_ids = "".join(
            str(index) * len(members) for index, members in enumerate(classes)
        )
        encoding = struct(
            lit(name).alias("name"),
            lit(alphabet).alias("alphabet"),
            split(lit(class_ids), "").alias("classes"),
            lit(1 - p_same_pair).alias("change_rate"),
            lit(variance).alias("change_variance"),
            lit(natural_coincidence).alias("written_coincidence"),
        )
        branches.append(when(token.rlike(f"^[{re.escape(alphabet)}]++$"), encoding))
    return coalesce(*branches)


def _index_of_coincidence(token: Column, symbols: Column, n: Column) -> Column:
    """Return the fraction of position pairs that hold the same symbol."""
    counts = transform(array_distinct(symbols), lambda s: n - length(replace(token, s)))
    return array_sum(transform(counts, lambda count: count * (count - 1))) / (
        n * (n - 1)
    )


def _uniformity_score(coincidence: Column, n: Column, k: Column) -> Column:
    """Return Pearson's chi-squared for k equally likely symbols as a Wilson-Hilferty z-score."""
    chi_squared = k * (1 + (n - 1) * coincidence) - n
    variance = 2 / (9 * (k - 1))
    return (cbrt(chi_squared / (k - 1)) - 1 + variance) / sqrt(variance)


def _class_changes(codes: Column, encoding: Column) -> Column:
    classes = encoding["classes"]
    return _sum_adjacent_pairs(
        codes, lambda a, b: (classes[a] != classes[b]).cast("int")
    )


def _runs_score(change_rate: Column, n: Column, encoding: Column) -> Column:
    """Return the runs-test z-score over character classes, or 0 for a single-class alphabet."""
    std_error = sqrt(encoding["change_variance"] / (n - 1))
    return coalesce(
        try_divide(change_rate - encoding["change_rate"], std_error), lit(0.0)
    )


def _serial_correlation_score(codes: Column, n: Column, k: Column) -> Column:
    """Return the z-score of the lag-1 autocorrelation of the symbols' alphabet indices."""
    mean, variance = (k - 1) / 2, (k * k - 1) / 12
    product_sum = _sum_adjacent_pairs(codes, lambda a, b: (a - mean) * (b - mean))
    return product_sum / variance / sqrt(n - 1)


def _p_value(scores: Column, n: Column, k: Column, encoding: Column) -> Column:
    coincidence = encoding["written_coincidence"]
    change_rate = least(
        lit(_NATURAL_TEXT_CLASS_CHANGE_RATE), encoding["change_rate"] / 2
    )
    expected = hypot(
        _uniformity_score(coincidence, n, k), _runs_score(change_rate, n, encoding)
    )
    observed = hypot(hypot(scores["uniformity"], scores["runs"]), scores["serial"])
    return let(observed - expected, _normal_cdf)


def _normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF with a logistic function, accurate to four decimals."""
    return 1 / (1 + exp(-1.5976 * z - 0.070566 * z * z * z))


def _sum_adjacent_pairs(
    codes: Column, pair_fn: Callable[[Column, Column], Column]
) -> Column:
    n_pairs = size(codes) - 1
    return array_sum(
        zip_with(F.slice(codes, 1, n_pairs), F.slice(codes, 2, n_pairs), pair_fn)
    )
