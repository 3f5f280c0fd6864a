"""Span-level language identification for mixed-language texts.

Each word's candidate languages are restricted by its script and scored with character n-grams.
Viterbi decoding then selects the best label sequence, with a penalty for each language switch.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftyard.llm.arrays import (
    Characters,
    SpanHasher,
    iter_blocks,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
)
from siftyard.llm.frames import column, map_text_blocks, text_column, with_struct_fields
from siftyard.llm.scripts import OTHER_SCRIPT, script_of

UNDETERMINED = "und"

_NGRAM_LENGTHS = (1, 2, 3, 4)
_NGRAM_BUCKETS = 1 << 18
# Feature layout per language: hashed n-gram counts, followed by word counts per script.
_NUM_FEATURES = _NGRAM_BUCKETS + OTHER_SCRIPT + 1
_UNSEEN_NGRAM_PROBABILITY = 1e-7
# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.02
_EXCLUDED_LOG_PROBABILITY = -1e4
# Each block needs a word-by-language score matrix, so more languages require smaller blocks.
_LARGEST_BLOCK = 2 << 20
_BLOCK_TIMES_LANGUAGES = 32 << 20
_RESULT_SCHEMA = """
    lang_pred string, score double, spans array<struct<start:int, end:int, lang:string>>"""


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors, n-gram log probabilities and a script-to-language candidate mask."""

    languages: list[str]
    priors: np.ndarray
    gram_scores: np.ndarray
    candidates: np.ndarray


def train_language_model(
    docs: DataFrame, *, text: str = "text", lang: str = "lang", max_languages: int = 512
) -> LanguageModel:
    """Train a model from the n-gram and script counts of texts with a non-null ``lang``.

    A language is included if its texts contain at least one word. The model uses about 1 MB per
    language and is shipped to every task, so exceeding ``max_languages`` raises ValueError.
    """
    examples = docs.select(
        column(lang).cast("string").alias("lang"), text_column(text).alias("text")
    )
    examples = examples.dropna()
    if examples.select("lang").distinct().count() > max_languages:
        raise ValueError(f"{lang} has more than {max_languages} values")
    partial_counts = examples.mapInArrow(
        _count_features, "lang string, feature long, n long"
    )
    table = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(table["lang"].unique().to_pylist())
    counts = np.zeros((_NUM_FEATURES, len(languages)), np.float32)
    lang_ids = pc.index_in(table["lang"], pa.array(languages, pa.string())).to_numpy()
    counts[table["feature"].to_numpy(), lang_ids] = table["n"].to_numpy()

    ngram_counts = counts[:_NGRAM_BUCKETS]
    script_counts = counts[_NGRAM_BUCKETS:]
    uses_script = script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(axis=0)
    return LanguageModel(
        languages,
        priors=np.log(script_counts.sum(axis=0) / script_counts.sum()),
        gram_scores=np.log(
            ngram_counts / ngram_counts.sum(axis=0) + _UNSEEN_NGRAM_PROBABILITY
        ),
        candidates=uses_script | ~uses_script.any(axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    switch_penalty: float = 20.0,
) -> DataFrame:
    """Add columns ``lang_pred``, its confidence ``score`` in [0, 1] and per-language ``spans``.

    Span offsets are end-exclusive and measured in code points. The prediction is the language with
    the most letters, with ties broken alphabetically. Its score is its fraction of the letters
    multiplied by its probability over those letters. If no language uses a script, all languages
    are candidates for it. The result is 'und' with score 0 and no spans if the text is null or has
    no letters, or if the model has no languages.
    """
    block_bytes = min(
        _LARGEST_BLOCK, _BLOCK_TIMES_LANGUAGES // max(len(model.languages), 1)
    )
    predict = partial(_predict_languages, model, switch_penalty)
    return with_struct_fields(
        docs, map_text_blocks(predict, text_column(text), _RESULT_SCHEMA, block_bytes)
    )


def viterbi(
    scores: np.ndarray, bounds: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the best-path state for each row of ``scores``, split into sequences at ``bounds``.

    Sequences are sorted longest first and decoded as a batch, so each time step is vectorized.
    """
    lengths = np.diff(bounds)
    starts = bounds[np.argsort(-lengths, kind="stable")]
    num_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_order = starts[concat_ranges(0, num_active)] + np.repeat(
        np.arange(len(num_active)), num_active
    )
    steps = list(zip(sizes_to_offsets(num_active).tolist(), num_active.tolist()))

    # Forward pass: score the best path into each state, relative to the best state at that step.
    path_scores = scores[step_order]
    prev_scores = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    for offset, count in steps:
        step_scores = path_scores[offset : offset + count]
        step_scores += prev_scores[:count]
        step_scores -= np.maximum.reduce(step_scores, axis=1, keepdims=True)
        prev_scores = np.maximum(step_scores, -switch_penalty)

    best_states = path_scores.argmax(axis=1)
    stay_mask = path_scores >= -switch_penalty
    for (offset, _), (next_offset, count) in reversed(list(zip(steps, steps[1:]))):
        next_states = best_states[next_offset : next_offset + count]
        should_stay = stay_mask[np.arange(offset, offset + count), next_states]
        np.copyto(best_states[offset : offset + count], next_states, where=should_stay)
    states = np.empty_like(best_states)
    states[step_order] = best_states
    return states


class _Words:
    """Words in a block of texts, defined as single-script runs with at least one letter."""

    def __init__(self, texts: Sequence[str]):
        self.characters = characters = Characters(texts)
        scripts = characters.map(script_of, np.uint8)
        self._lowered = characters.lowered()
        starts, ends = find_runs(scripts)
        letter_counts = np.add.reduceat(characters.map(str.isalpha, np.int32), starts)
        is_word = letter_counts > 0
        self.starts = starts[is_word]
        self.ends = ends[is_word]
        self.letters = letter_counts[is_word]
        encoded = pa.array(
            SpanHasher(self._lowered)(self.starts, self.ends)
        ).dictionary_encode()
        # Store each word's dictionary index and one representative occurrence per distinct word.
        self.distinct = encoded.indices.to_numpy()
        self._examples = np.zeros(len(encoded.dictionary), np.intp)
        self._examples[self.distinct] = np.arange(len(self.distinct))
        self.scripts = scripts[self.starts[self._examples]]

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the distinct words' hash buckets and n-gram counts."""
        starts = self.starts[self._examples]
        sizes = self.ends[self._examples] - starts
        # Pad with spaces to mark word boundaries, so even a one-letter word yields a 4-gram.
        offsets = sizes_to_offsets(sizes + 3)
        padded = np.full(offsets[-1], ord(" "), np.uint32)
        padded[concat_ranges(offsets[:-1] + 1, sizes)] = self._lowered[
            concat_ranges(starts, sizes)
        ]
        hasher = SpanHasher(padded)
        for n in _NGRAM_LENGTHS:
            counts = sizes + (n == 2)
            positions = concat_ranges(offsets[:-1] + (n == 1), counts)
            yield hasher(positions, positions + n).view(np.int64) & (
                _NGRAM_BUCKETS - 1
            ), counts


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language = defaultdict(lambda: np.zeros(_NUM_FEATURES, np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            feature_counts = counts_by_language[language.as_py()]
            for block in iter_blocks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                words = _Words(block.to_pylist())
                word_counts = np.bincount(words.distinct)
                np.add.at(feature_counts[_NGRAM_BUCKETS:], words.scripts, word_counts)
                for buckets, ngram_counts in words.grams():
                    np.add.at(
                        feature_counts, buckets, np.repeat(word_counts, ngram_counts)
                    )
    for language, feature_counts in counts_by_language.items():
        features = np.flatnonzero(feature_counts)
        labels = pa.repeat(language, len(features))
        yield pa.record_batch(
            {"lang": labels, "feature": features, "n": feature_counts[features]}
        )


def _predict_languages(
    model: LanguageModel, switch_penalty: float, texts: list[str]
) -> list[tuple]:
    words = _Words(texts)
    results = [(UNDETERMINED, 0.0, [])] * len(texts)
    if not model.languages or not len(words.starts):
        return results
    scores = _score_words(model, words)
    bounds = np.searchsorted(words.starts, words.characters.bounds)
    docs_with_words = np.flatnonzero(np.diff(bounds))
    scores[bounds[docs_with_words]] += model.priors
    states = viterbi(scores, bounds, switch_penalty)

    doc_ids = np.repeat(np.arange(len(texts)), np.diff(bounds))
    run_starts, run_ends = find_runs(doc_ids * len(model.languages) + states + 1)
    doc_ids, states = doc_ids[run_starts], states[run_starts]
    letter_counts, logits = np.zeros((2, len(texts), len(model.languages)))
    np.add.at(
        letter_counts, (doc_ids, states), np.add.reduceat(words.letters, run_starts)
    )
    top_lang_ids = letter_counts.argmax(axis=1)
    is_top = states == top_lang_ids[doc_ids]
    np.add.at(
        logits,
        doc_ids[is_top],
        np.add.reduceat(scores, run_starts, dtype=np.float64)[is_top],
    )
    probs = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))

    spans = defaultdict(list)
    doc_offsets = words.characters.bounds[doc_ids]
    span_bounds = (
        words.starts[run_starts] - doc_offsets,
        words.ends[run_ends - 1] - doc_offsets,
    )
    for doc_id, start, end, state in zip(
        *(arr.tolist() for arr in (doc_ids, *span_bounds, states))
    ):
        spans[doc_id].append((start, end, model.languages[state]))
    for doc_id, lang_id in zip(
        docs_with_words.tolist(), top_lang_ids[docs_with_words].tolist()
    ):
        score = (
            probs[doc_id, lang_id]
            * letter_counts[doc_id, lang_id]
            / letter_counts[doc_id].sum()
        )
        results[doc_id] = model.languages[lang_id], min(score, 1.0), spans[doc_id]
    return results


def _score_words(model: LanguageModel, words: _Words) -> np.ndarray:
    """Return each word's relative log-likelihood per language, averaged over n-gram lengths."""
    totals = sum(
        np.add.reduceat(
            model.gram_scores.take(buckets, axis=0), sizes_to_offsets(counts)[:-1]
        )
        for buckets, counts in words.grams()
    )
    masked = np.where(
        model.candidates[words.scripts], totals / len(_NGRAM_LENGTHS), -np.inf
    )
    relative = np.maximum(
        masked - masked.max(axis=1, keepdims=True), _EXCLUDED_LOG_PROBABILITY
    )
    return relative.take(words.distinct, axis=0)
