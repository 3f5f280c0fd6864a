"""Toxicity classification by compression distance.

One Zstandard dictionary is trained on toxic texts and one on non-toxic texts. Every window of a
document is compressed with both, and its *gain* is the number of bytes that the toxic dictionary
saves over the other. Gains above a calibrated threshold count as evidence of toxicity.

Abuse is usually a few words in otherwise normal prose, so dictionaries trained on raw text are
dominated by content common to both classes. Two preprocessing steps isolate the signal. First, each
word is encoded as fixed-width hash codes of its stem and its full form, so that a short insult saves
as many bytes as a long one and partial words save none. Second, each dictionary is trained only on
the codes that are distinctive of its class.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from siftyard.llm.arrays import (
    Characters,
    SpanHasher,
    sizes_to_offsets,
    find_runs,
    hash_integers,
)
from siftyard.llm.frames import column, map_text_blocks, text_column, with_struct_fields
from siftyard.llm.sampling import sample_by_label

WINDOW_WORDS = 32
# Evidence comes from the highest-scoring span of windows, so a long text cannot dilute a toxic
# passage. Additive smoothing keeps one chance match in a very short text from inflating the rate.
_STRETCH_WINDOWS, _ADDED_WORDS = 16, 200
_STEM_LETTERS, _SHINGLE_WORDS = 5, 3
_GAIN_THRESHOLDS = (0, 1, 2, 3, 4, 6, 8)
_NUM_FOLDS = 4
# Minimum frequency ratio and log-likelihood ratio for a code to be distinctive of a class.
_TYPICAL_RATIO, _TYPICAL_EVIDENCE = 8.0, 8.0
_MIN_CODES = 32
# Zstandard stores a window uncompressed unless it shrinks, which would hide small gains.
_PADDING = bytes(64)


@dataclass(frozen=True)
class Dictionaries:
    """Zstandard dictionaries for the non-toxic (``ordinary``) and toxic classes."""

    ordinary: bytes
    toxic: bytes

    def gains(self, windows: Sequence[bytes]) -> np.ndarray:
        """Return the bytes saved per window by the toxic dictionary over the non-toxic one."""
        return _compressed_sizes(windows, self.ordinary) - _compressed_sizes(
            windows, self.toxic
        )

    def evidence(
        self, encoded_texts: Sequence[np.ndarray], thresholds: Sequence[int]
    ) -> np.ndarray:
        """Return the square root of the peak rolling excess gain per word, by threshold and text."""
        window_starts = [
            range(0, max(len(words), 1), WINDOW_WORDS) for words in encoded_texts
        ]
        windows = [
            words[i : i + WINDOW_WORDS]
            for words, starts in zip(encoded_texts, window_starts)
            for i in starts
        ]
        offsets = sizes_to_offsets([len(starts) for starts in window_starts])
        gains = self.gains([window.tobytes() + _PADDING for window in windows])
        span_ends = np.minimum(
            np.arange(len(windows)) + _STRETCH_WINDOWS,
            np.repeat(offsets[1:], np.diff(offsets)),
        )

        def rolling_sum(values: Sequence[int]) -> np.ndarray:
            prefix_sums = sizes_to_offsets(values)
            return prefix_sums[span_ends] - prefix_sums[:-1]

        word_counts = rolling_sum([len(window) for window in windows]) + _ADDED_WORDS
        rates = [
            rolling_sum(np.maximum(gains - threshold, 0)) / word_counts
            for threshold in thresholds
        ]
        return np.sqrt(100 * np.maximum.reduceat(rates, offsets[:-1], axis=1))


@dataclass(frozen=True)
class ToxicityModel:
    """Trained dictionaries, a per-window gain threshold and logistic calibration parameters."""

    dictionaries: Dictionaries
    threshold: int
    slope: float
    intercept: float

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        [evidence] = self.dictionaries.evidence(
            encode_word_codes(texts), [self.threshold]
        )
        return _sigmoid(self.slope * evidence + self.intercept)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    sample_rows: int = 4_000,
    sample_bytes: int = 8 << 20,
    dictionary_bytes: int = 1 << 17,
) -> ToxicityModel:
    """Fit a model on the documents labeled 0 or 1 in ``labels``, ignoring all others.

    Each class is limited to ``sample_rows`` distinct texts and ``sample_bytes`` bytes in total.
    If either class has no examples, the model gives every text the same score.
    """
    doc_labels = labels.select(
        column(key).alias("id"), column(label).cast("int").alias("label")
    )
    counts = dict(
        doc_labels.filter(col("label").isin(0, 1)).groupBy("label").count().collect()
    )
    non_toxic, toxic = sample_by_label(
        docs,
        doc_labels,
        (0, 1),
        key=key,
        text=text,
        max_rows=sample_rows,
        max_bytes=sample_bytes,
    )
    toxic_prior = (counts.get(1, 0) + 0.1) / (sum(counts.values()) + 1)
    return fit_toxicity(non_toxic, toxic, toxic_prior, dictionary_bytes)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add the columns ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5).

    Every window of a text is scored, and the score depends only on the text. A null or empty text
    provides no evidence, so it gets the model's lowest score.
    """

    def score_block(texts: list[str]) -> list[tuple[float, int]]:
        return [(score, int(score >= 0.5)) for score in model.scores(texts).tolist()]

    return with_struct_fields(
        docs,
        map_text_blocks(score_block, text_column(text), "score double, predicted int"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Filter out rows that ``score_toxicity`` predicts to be toxic, leaving the rest unchanged."""
    nested_docs = docs.select(struct("*").alias("document"), column(text).alias("text"))
    return (
        score_toxicity(nested_docs, model)
        .filter(col("predicted") == 0)
        .select("document.*")
    )


def fit_toxicity(
    non_toxic: Sequence[str],
    toxic: Sequence[str],
    toxic_prior: float,
    dictionary_bytes: int,
) -> ToxicityModel:
    """Train the dictionaries and calibrate the model using k-fold cross-validation.

    ``toxic_prior`` is the fraction of toxic texts in the corpus; the sample is reweighted to match.
    """
    if not non_toxic or not toxic:
        log_odds = np.log(toxic_prior / (1 - toxic_prior))
        return ToxicityModel(
            Dictionaries(b"", b""), threshold=0, slope=0.0, intercept=log_odds
        )
    non_toxic = _encode_and_deduplicate(non_toxic)
    toxic = _encode_and_deduplicate(toxic)
    encoded_texts = np.fromiter(non_toxic + toxic, object)
    is_toxic = np.arange(len(encoded_texts)) >= len(non_toxic)
    evidence = np.zeros((len(_GAIN_THRESHOLDS), len(encoded_texts)))
    for fold in range(min(_NUM_FOLDS, len(encoded_texts))):
        is_held_out = np.arange(len(encoded_texts)) % _NUM_FOLDS == fold
        fold_dictionaries = _train_dictionaries(
            encoded_texts[~is_held_out], is_toxic[~is_held_out], dictionary_bytes
        )
        evidence[:, is_held_out] = fold_dictionaries.evidence(
            encoded_texts[is_held_out], _GAIN_THRESHOLDS
        )
    weights = np.where(
        is_toxic, toxic_prior / len(toxic), (1 - toxic_prior) / len(non_toxic)
    )
    fits = (
        _fit_logistic_calibration(row, is_toxic, weights * len(encoded_texts))
        for row in evidence
    )
    (_, slope, intercept), threshold = min(zip(fits, _GAIN_THRESHOLDS))
    dictionaries = _train_dictionaries(encoded_texts, is_toxic, dictionary_bytes)
    return ToxicityModel(dictionaries, threshold, max(slope, 0.0), intercept)


def encode_word_codes(texts: Sequence[str]) -> list[np.ndarray]:
    """Encode each text as one row per word of case-insensitive 64-bit stem and word hash codes."""
    characters = Characters([text.replace("ß", "ss") for text in texts])
    starts, ends = find_runs(characters.map(str.isalnum, bool))
    hasher = SpanHasher(characters.lowered())
    stem_codes = hash_integers(hasher(starts, np.minimum(starts + _STEM_LETTERS, ends)))
    codes = np.column_stack([stem_codes, hasher(starts, ends)])
    return np.split(codes, np.searchsorted(starts, characters.bounds[1:-1]))


def _encode_and_deduplicate(texts: Sequence[str]) -> list[np.ndarray]:
    """Encode texts and drop near-duplicates, whose words would otherwise appear distinctive.

    A text is a near-duplicate if most of its bottom-k shingle hashes have already been seen.
    """
    unique_texts, seen_hashes = [], set()
    for text in texts:
        [words] = encode_word_codes([text])
        starts = np.arange(len(words) - _SHINGLE_WORDS + 1)
        sketch = set(
            np.sort(SpanHasher(words[:, 1])(starts, starts + _SHINGLE_WORDS))[
                :5
            ].tolist()
        )
        if 2 * len(seen_hashes & sketch) <= len(sketch):
            unique_texts.append(words)
        seen_hashes.update(sketch)
    return unique_texts


def _train_dictionaries(
    encoded_texts: np.ndarray, is_toxic: np.ndarray, size: int
) -> Dictionaries:
    """Train one dictionary per class, using the same code limit so neither has a size advantage."""
    class_texts = encoded_texts[~is_toxic], encoded_texts[is_toxic]
    class_codes = [_collect_word_codes(texts) for texts in class_texts]
    ranked = _rank_distinctive_codes(*class_codes), _rank_distinctive_codes(
        *reversed(class_codes)
    )
    max_codes = max(
        _MIN_CODES, *((llr >= _TYPICAL_EVIDENCE).sum() for _, llr in ranked)
    )
    top_codes = (np.sort(codes[:max_codes]) for codes, _ in ranked)
    return Dictionaries(
        *(_train_dictionary(*args, size) for args in zip(class_texts, top_codes))
    )


def _collect_word_codes(encoded_texts: np.ndarray) -> np.ndarray:
    """Return the sorted codes of each text's distinct words. A stem counts once per word form."""
    distinct_codes = (
        words[np.unique(words[:, 1], return_index=True)[1]].ravel()
        for words in encoded_texts
    )
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *distinct_codes]))


def _rank_distinctive_codes(
    target_codes: np.ndarray, other_codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return codes overrepresented in the target class and their log-likelihood ratios (LLR).

    Results are sorted by descending LLR.
    """
    if not len(target_codes) or not len(other_codes):
        return target_codes[:0], np.zeros(0)
    codes, target_counts = np.unique(target_codes, return_counts=True)
    other_counts = np.searchsorted(other_codes, codes, "right") - np.searchsorted(
        other_codes, codes
    )
    pooled_rate = (target_counts + other_counts) / (
        len(target_codes) + len(other_codes)
    )
    target_rate = target_counts / len(target_codes)
    other_rate = other_counts / len(other_codes)
    llr = target_counts * np.log(target_rate / pooled_rate)
    llr += other_counts * np.log(np.where(other_counts, other_rate / pooled_rate, 1))
    distinctive_indices = np.flatnonzero(target_rate >= _TYPICAL_RATIO * other_rate)
    ranking = distinctive_indices[np.argsort(-llr[distinctive_indices], kind="stable")]
    return codes[ranking], llr[ranking]


def _train_dictionary(
    encoded_texts: np.ndarray, top_codes: np.ndarray, size: int
) -> bytes:
    if not len(top_codes):
        return b""
    filtered_texts = (
        text[top_codes.take(top_codes.searchsorted(text), mode="clip") == text]
        for text in encoded_texts
    )
    samples = [codes.tobytes() for codes in filtered_texts if len(codes)]
    try:
        return zstandard.train_dictionary(
            size, samples, k=64, d=8, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to a raw-content dictionary.
        return b"".join(samples)[-size:]


def _compressed_sizes(windows: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=18,
        write_dict_id=False,
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


def _fit_logistic_calibration(
    evidence: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, float, float]:
    """Fit a logistic regression with a small L2 penalty; return its loss, slope and intercept."""
    features = np.column_stack([evidence, np.ones_like(evidence)])
    coefs = np.zeros(2)
    l2_penalty = 0.01
    for _ in range(25):
        probs = _sigmoid(features @ coefs)
        gradient = features.T @ (weights * (probs - is_toxic)) + l2_penalty * coefs
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(2)
        coefs -= np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    margins = np.where(is_toxic, 1, -1) * (features @ coefs)
    return float(weights @ np.logaddexp(0, -margins)), *coefs.tolist()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
