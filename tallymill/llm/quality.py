"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.llm.chain_crf import ChainModel, fit_chain_model
from tallymill.llm.fitting import sample_labelled_texts
from tallymill.llm.rows import (
    Columns,
    add_fields,
    to_list_array,
    sliced_udf,
    iter_slices,
    clean_text_col,
)
from tallymill.llm.words import (
    Lines,
    Words,
    byte_class,
    sizes_to_offsets,
    segment_ids,
    factorise_pairs,
    duplicate_mask,
    segment_sum,
)

_CAPITAL = byte_class(rb"[A-Z]")
_SENTENCE_END = byte_class(rb"[.?!\"')]")

# Character classes whose per-line ratios are used as features.
_CHARACTER_CLASSES = (
    byte_class(rb"[a-z\xC0-\xFF]"),
    _CAPITAL,
    byte_class(rb"[0-9]"),
    byte_class(rb"\s"),
    byte_class(rb"[.,;:'\"()-]"),
    byte_class(rb"[!?]"),
    byte_class(rb"[#$%&*+/<=>@\[\\\]^_`{|}~]"),
)

# Each training chain spans this many documents so that chains contain label transitions.
_DOCUMENTS_PER_CHAIN = 3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    key: str = "doc_id",
    text: str = "text",
    max_rows: int = 8_000,
    max_bytes: int = 24 << 20,
    ridge: float = 1.0,
    iterations: int = 80,
) -> ChainModel:
    """Fit the line-level CRF on documents labelled 1 (good) or 0 (bad).

    Training uses at most ``max_rows`` labelled texts and ``max_bytes`` in total; see
    ``sample_labelled_texts`` for the sampling and the handling of null and conflicting labels. Each
    line inherits its document's label. Documents are concatenated into longer chains, since the
    model would otherwise never see a transition between good and bad lines. With no labels, every
    line gets a probability of 0.5.
    """
    sample = sample_labelled_texts(
        docs, labels, label, key=key, text=text, max_rows=max_rows, max_bytes=max_bytes
    )
    features, line_counts = [], []
    for row_slice in list(iter_slices(sample.texts)) or [slice(0)]:
        words = Words(sample.texts[row_slice])
        lines = Lines(words)
        features.append(_extract_line_features(words, lines))
        line_counts.append(np.diff(lines.offsets))
    doc_indices = segment_ids(sizes_to_offsets(np.concatenate(line_counts)))
    is_chain_start = np.diff(doc_indices // _DOCUMENTS_PER_CHAIN, prepend=-1) > 0
    line_labels = sample.labels[doc_indices]
    return fit_chain_model(
        np.concatenate(features), is_chain_start, line_labels, ridge, iterations
    )


def score_quality(docs: DataFrame, model: ChainModel, text: str = "text") -> DataFrame:
    """Add the ``score`` (0 to 1), ``line_scores`` and ``n_bad_lines`` columns.

    ``line_scores`` holds the probability that each line is good, computed by forward-backward over
    the whole text; a line below 0.5 is bad. ``score`` is their mean, weighted by line length.
    Blank lines are skipped and get a null line score. A null, empty or blank text scores 0.
    Duplicate rows get the same scores, and existing columns with these names are replaced.
    """

    def score_batch(texts: pa.Array) -> Columns:
        words = Words(texts)
        lines = Lines(words)
        is_chain_start = np.diff(segment_ids(lines.offsets), prepend=-1) > 0
        good_probs = model.marginals(
            _extract_line_features(words, lines), is_chain_start
        )
        line_lengths = words.characters(lines.starts, lines.ends)
        text_lengths = np.maximum(segment_sum(line_lengths, lines.offsets), 1)
        line_scores = np.zeros(len(lines.filled))
        line_scores[lines.filled] = good_probs
        return {
            "score": (
                segment_sum(good_probs * line_lengths, lines.offsets) / text_lengths
            ).clip(0, 1),
            "line_scores": to_list_array(
                lines.all_offsets, pa.array(line_scores, mask=~lines.filled)
            ),
            "n_bad_lines": segment_sum(good_probs < 0.5, lines.offsets),
        }

    score_udf = sliced_udf(
        score_batch, "score double, line_scores array<double>, n_bad_lines bigint"
    )
    return add_fields(docs, score_udf(clean_text_col(text)))


def _extract_line_features(words: Words, lines: Lines) -> np.ndarray:
    """Return a row of language-independent composition, repetition and shape features per line.

    Ratios are noisy for very short lines, so each is also included scaled by a line-length weight.
    """
    line_lengths = words.characters(lines.starts, lines.ends)
    n_words = np.diff(lines.word_offsets)
    ratios = np.column_stack(
        [
            words.count(char_class, lines.starts, lines.ends) / line_lengths
            for char_class in _CHARACTER_CLASSES
        ]
        + [
            segment_sum(flags, lines.word_offsets) / n_words
            for flags in _compute_word_flags(words, lines)
        ]
    )
    length_weight = n_words / (n_words + 8)
    shape_features = [
        np.ones(len(line_lengths)),
        length_weight,
        np.log1p(np.minimum(n_words, 200)) / 5,
        lines.is_repeat,
        words.flags(_CAPITAL)[words.starts[lines.word_offsets[:-1]]],
        words.flags(_SENTENCE_END)[words.ends[lines.word_offsets[1:] - 1] - 1],
    ]
    return np.column_stack(
        [*shape_features, np.sqrt(ratios), ratios * length_weight[:, None]]
    )


def _compute_word_flags(words: Words, lines: Lines) -> list[np.ndarray]:
    """Flag short words, long words, consecutive and within-line duplicates, and repeated trigrams."""
    word_ids, _ = words.numbered()
    doc_indices = segment_ids(words.offsets)
    doc_word_ids = factorise_pairs(doc_indices, word_ids)
    previous_ids = np.roll(doc_word_ids, 1)
    positions = np.arange(len(word_ids)) - words.offsets[doc_indices]
    trigram_ids = factorise_pairs(
        factorise_pairs(np.roll(doc_word_ids, 2), previous_ids), doc_word_ids
    )
    return [
        words.ends - words.starts <= 3,
        words.ends - words.starts >= 15,
        (doc_word_ids == previous_ids) & (positions >= 1),
        duplicate_mask(factorise_pairs(segment_ids(lines.word_offsets), word_ids)),
        duplicate_mask(factorise_pairs(trigram_ids, np.minimum(positions, 2))),
    ]
