"""A toxicity classifier trained to be invariant to the identity group a sentence mentions.

A sentence's score is linear in its terms: unigrams, stems and bigrams. Sentence scores are
max-pooled per text, so length neither dilutes nor accumulates toxicity. Training uses
counterfactual logit pairing: it swaps the identity terms in the labelled sentences and penalises
any change in score.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from tallymill.llm.fitting import Sample, sample_labelled_texts, minimise
from tallymill.llm.identities import IDENTITY_GROUPS, generate_counterfactuals
from tallymill.llm.rows import (
    Columns,
    add_fields,
    pack_rows,
    sliced_udf,
    iter_slices,
    clean_text_col,
)
from tallymill.llm.words import (
    LETTER_OR_DIGIT,
    Words,
    byte_class,
    segment_max,
    sizes_to_offsets,
    segment_ids,
)

_SENTENCE_END = byte_class(rb"[.!?\n]")
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"
_STEM_LENGTH = 5
_PAIR_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ToxicityModel(NamedTuple):
    """Selected term hashes, their weights, and the bias (the logit when no term matches)."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


class _SentenceTerms(NamedTuple):
    """A sparse sentence-term matrix in COO format. ``offsets`` groups the sentences by text."""

    sentence: np.ndarray
    term: np.ndarray
    offsets: np.ndarray

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.sentence, weights[self.term], self.offsets[-1]).astype(
            float
        )

    def gradient(self, sentence_grads: np.ndarray, n_terms: int) -> np.ndarray:
        return np.bincount(self.term, sentence_grads[self.sentence], n_terms)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    key: str = "doc_id",
    text: str = "text",
    max_rows: int = 16_000,
    max_bytes: int = 40 << 20,
    max_terms: int = 50_000,
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS,
    pairing: float = 1.0,
    ridge: float = 0.01,
    iterations: int = 200,
) -> ToxicityModel:
    """Train the classifier on texts labelled 1 (toxic) or 0.

    Training uses at most ``max_rows`` labelled texts and ``max_bytes`` in total, split evenly
    between the classes. See ``sample_labelled_texts`` for sampling and the handling of null and
    conflicting labels. The model keeps up to ``max_terms`` terms that are significantly associated
    with the label. ``pairing`` weights the penalty on the squared change in a sentence's logit when
    an identity term is swapped for another in its group; 0 disables it. If either class is missing,
    the model predicts the base rate for every text.
    """
    sample = sample_labelled_texts(
        docs,
        labels,
        label,
        key=key,
        text=text,
        max_rows=max_rows,
        max_bytes=max_bytes,
        balanced=True,
    )
    terms, log_odds = _select_significant_terms(sample, max_terms)
    sentences = _find_terms(sample.texts, terms)
    pairs = list(
        generate_counterfactuals(
            (text.as_py() for text in sample.texts), identity_groups
        )
    )
    original, swapped = (
        _find_terms(pa.array([pair[side] for pair in pairs], pa.string()), terms)
        for side in (0, 1)
    )
    sample_weights = _class_weights(sample)[sample.labels]
    base_logit = np.log((sample.class_rows[1] + 0.1) / (sample.class_rows[0] + 0.9))
    prior_mean = np.append(np.zeros(len(terms)), base_logit)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = _max_pooled_log_loss(
            params, sentences, sample.labels, sample_weights
        )
        delta = original.evidence(params) - swapped.evidence(params)
        pairing_grad = original.gradient(delta, len(params)) - swapped.gradient(
            delta, len(params)
        )
        deviation = params - prior_mean
        loss += pairing * delta @ delta / 2 + ridge * deviation @ deviation / 2
        return loss, gradient + pairing * pairing_grad + ridge * deviation

    fitted_params = minimise(objective, np.append(log_odds, base_logit), iterations)
    return ToxicityModel(terms, fitted_params[:-1], float(fitted_params[-1]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column: each text's toxicity probability, from its highest-scoring sentence.

    Null and empty texts get the minimum score, the same as a text with no matching terms.
    Duplicate rows get the same score, and an existing ``score`` column is replaced.
    """

    def score_batch(texts: pa.Array) -> Columns:
        sentences = _find_terms(texts, model.terms)
        max_scores = segment_max(sentences.evidence(model.weights), sentences.offsets)
        return {"score": _sigmoid(model.bias + np.maximum(max_scores, 0))}

    return add_fields(
        docs, sliced_udf(score_batch, "score double")(clean_text_col(text))
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return the original rows whose ``score_toxicity`` score is below the threshold."""
    scored = score_toxicity(pack_rows(docs, text), model)
    return scored.filter(col("score") < threshold).select("row.*")


def _max_pooled_log_loss(
    params: np.ndarray,
    sentences: _SentenceTerms,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the weighted log loss over the texts and its gradient. ``params[-1]`` is the bias."""
    scores = sentences.evidence(params)
    text_ids = segment_ids(sentences.offsets)
    max_scores = np.maximum(segment_max(scores, sentences.offsets), 0)
    logits = params[-1] + max_scores
    errors = sample_weights * (_sigmoid(logits) - labels)
    is_max = scores == max_scores[text_ids]
    tie_counts = np.maximum(np.bincount(text_ids, is_max, len(labels)), 1)
    gradient = sentences.gradient(
        is_max * (errors / tie_counts)[text_ids], len(params) - 1
    )
    loss = sample_weights @ (np.logaddexp(0, logits) - labels * logits)
    return loss, np.append(gradient, errors.sum())


def _class_weights(sample: Sample) -> np.ndarray:
    """Return weights that restore the original class proportions in a balanced sample."""
    priors = np.array(sample.class_rows) / max(sum(sample.class_rows), 1)
    return (
        priors
        * len(sample.labels)
        / np.maximum(np.bincount(sample.labels, minlength=2), 1)
    )


def _select_significant_terms(
    sample: Sample, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms significantly associated with the label, and their log odds ratios.

    A term is selected if its likelihood-ratio (G-test) statistic exceeds 2 ln(terms tested),
    roughly the maximum expected by chance from that many unrelated terms.
    """
    toxic, clean = (sample.texts.filter(sample.labels == label) for label in (1, 0))
    if not len(toxic) or not len(clean):
        return np.zeros(0, np.uint64), np.zeros(0)
    hashes = np.concatenate(
        [_distinct_terms_per_text(toxic[rows]) for rows in iter_slices(toxic)]
    )
    terms, toxic_freq = np.unique(hashes, return_counts=True)
    terms = terms[toxic_freq > 1]
    toxic_freq = toxic_freq[toxic_freq > 1]
    hashes = np.concatenate(
        [_distinct_terms_per_text(clean[rows]) for rows in iter_slices(clean)]
    )
    hashes.sort()
    clean_freq = np.searchsorted(hashes, terms, "right") - np.searchsorted(
        hashes, terms
    )

    counts = np.array(
        [[toxic_freq, clean_freq], [len(toxic) - toxic_freq, len(clean) - clean_freq]]
    )
    expected = (
        counts.sum(axis=0) * counts.sum(axis=1, keepdims=True) / len(sample.labels)
    )
    ratios = np.divide(counts, expected, out=np.ones_like(expected), where=counts > 0)
    statistic = 2 * (counts * np.log(ratios)).sum(axis=(0, 1))
    selected = np.argsort(-statistic, kind="stable")[:max_terms]
    selected = selected[statistic[selected] > 2 * np.log(len(terms) + 1)]
    odds = (counts[0][:, selected] + 0.5) / (counts[1][:, selected] + 0.5)
    return terms[selected], np.log(odds[0] / odds[1])


def _distinct_terms_per_text(texts: pa.Array) -> np.ndarray:
    hashes, sentence_ids, offsets = _extract_terms(texts)
    encoded = pa.array(hashes).dictionary_encode()
    _, term_ids = _distinct_pairs(
        segment_ids(offsets)[sentence_ids], encoded.indices.to_numpy()
    )
    return encoded.dictionary.to_numpy()[term_ids]


def _find_terms(texts: pa.Array, terms: np.ndarray) -> _SentenceTerms:
    vocabulary = pa.array(terms)
    parts = []
    sentence_offset = 0
    for rows in list(iter_slices(texts)) or [slice(0)]:
        hashes, sentence_ids, offsets = _extract_terms(texts[rows])
        term_ids = pc.index_in(hashes, vocabulary).fill_null(-1).to_numpy()
        sentence_ids, term_ids = _distinct_pairs(
            sentence_ids[term_ids >= 0], term_ids[term_ids >= 0]
        )
        parts.append((sentence_ids + sentence_offset, term_ids, np.diff(offsets)))
        sentence_offset += offsets[-1]
    sentence_ids, term_ids, sentence_counts = map(np.concatenate, zip(*parts))
    return _SentenceTerms(sentence_ids, term_ids, sizes_to_offsets(sentence_counts))


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each term's hash and sentence ID, and the sentence offsets of the texts."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    words = Words(normalised, LETTER_OR_DIGIT)
    sentence_ends = np.flatnonzero(words.flags(_SENTENCE_END))
    sentence_ids = segment_ids(
        np.append(0, np.searchsorted(words.starts, sentence_ends))
    )
    word_ids, vocabulary = words.numbered()
    unigrams = _hash_strings(vocabulary)[word_ids]
    stems = ~_hash_strings(pc.utf8_slice_codeunits(vocabulary, 0, _STEM_LENGTH))[
        word_ids
    ]
    is_bigram = sentence_ids[1:] == sentence_ids[:-1]
    bigrams = (unigrams[:-1] * _PAIR_HASH_MULTIPLIER + unigrams[1:])[is_bigram]
    return (
        np.concatenate([unigrams, stems, bigrams]),
        np.concatenate([sentence_ids, sentence_ids, sentence_ids[1:][is_bigram]]),
        np.searchsorted(sentence_ends, words.bounds),
    )


def _hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, encoded), np.uint64, len(encoded))


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(pc.unique(first << 32 | second).to_numpy(), 1 << 32)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
