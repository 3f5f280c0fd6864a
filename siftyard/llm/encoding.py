"""Batch text encoding with a tokenizer from the ``tokenizers`` package."""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from siftyard.llm.arrays import flatten_bytes

_MAX_CACHED_PIECES = 1 << 19
# An optional space, then Latin, Greek or Cyrillic letters, which are stable across Unicode versions.
_SINGLE_WORD_PATTERN = r"^ ?[^\PL\x{0530}-\x{10FFFF}]+$"
_BLANKS, _PUNCTUATION = " \n", ".,;:!?"
_MAX_WHITESPACE_CODE_POINT = 0x3000


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, plus the metadata a job needs before tasks load it."""

    definition: str
    largest_id: int
    splits_at_words: bool

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a definition from a file on the driver. It is shipped to executors with the job."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        largest_id = max(tokenizer.get_vocab().values())
        return cls(definition, largest_id, _splits_at_words(json.loads(definition)))


class Encoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode`` without special tokens.

    A byte-level tokenizer never merges a word with the whitespace or punctuation after it, so texts
    can be split there and each distinct piece encoded once. Other tokenizers encode whole texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._encode = partial(tokenizer.encode, add_special_tokens=False)
        self._model = tokenizer.model
        self._splits = vocabulary.splits_at_words
        self._pieces = pa.array([], pa.large_string())
        self._piece_ids = self._tokenize(self._pieces)
        self._cuts = _build_split_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._splits:
            encoded = self._tokenize(texts)
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        content, offsets = flatten_bytes(texts)
        is_split_point = np.zeros(len(content) + 1, bool)
        for delimiters, can_split_after in self._cuts.items():
            positions = np.flatnonzero(
                np.logical_or.reduce([content == ord(char) for char in delimiters])
            )
            is_split_point[positions] = can_split_after[
                *(content.take(positions - n, mode="clip") for n in (2, 1))
            ]
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        buffers = pa.py_buffer(split_points), pa.py_buffer(content)
        pieces = pa.LargeStringArray.from_buffers(
            len(split_points) - 1, *buffers
        ).dictionary_encode()
        encoded = self._recall(pieces.dictionary).take(pieces.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(split_points, offsets)],
        )

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Return token ids for distinct pieces, caching those seen first as they tend to be common."""
        cache_indices = (
            pc.index_in(pieces, self._pieces).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_word = np.array(
            pc.match_substring_regex(pieces.take(misses), _SINGLE_WORD_PATTERN)
        )
        words = pieces.take(misses[is_word])
        non_words = pieces.take(misses[~is_word])
        ordered_misses = np.append(misses[is_word], misses[~is_word])
        cache_indices[ordered_misses] = len(self._pieces) + np.arange(len(misses))
        piece_ids = pa.concat_arrays(
            [self._piece_ids, self._merge(words), self._tokenize(non_words)]
        )
        if len(self._pieces) < _MAX_CACHED_PIECES:
            self._pieces, self._piece_ids = (
                pa.concat_arrays([self._pieces, words, non_words]),
                piece_ids,
            )
        return piece_ids.take(cache_indices)

    def _merge(self, words: pa.Array) -> pa.Array:
        """Encode single words directly with the model, since they need no pre-tokenization."""
        content, offsets = flatten_bytes(words)
        byte_level_text = (
            _build_byte_alphabet().take(content).tobytes().decode("utf-16-le")
        )
        byte_level_words = (
            byte_level_text[start:end] for start, end in pairwise(offsets.tolist())
        )
        return _to_arrow_id_lists(
            [token.id for token in self._model.tokenize(word)]
            for word in byte_level_words
        )

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        return _to_arrow_id_lists(self._encode(text).ids for text in texts.to_pylist())


def _to_arrow_id_lists(id_lists: Iterable[list[int]]) -> pa.Array:
    flat_ids, offsets = [], [0]
    for token_ids in id_lists:
        flat_ids += token_ids
        offsets.append(len(flat_ids))
    return pa.LargeListArray.from_arrays(
        np.array(offsets), np.array(flat_ids, np.uint32)
    )


def _build_byte_alphabet() -> np.ndarray:
    """Build the byte-to-Unicode table: visible bytes map to themselves, the rest to 256 and up."""
    needs_remap = np.array(
        [not chr(byte).isprintable() or byte == ord(" ") for byte in range(256)]
    )
    return np.where(needs_remap, 255 + np.cumsum(needs_remap), np.arange(256)).astype(
        "<u2"
    )


def _build_split_table() -> dict[str, np.ndarray]:
    """Build a lookup table of safe splits per delimiter set, indexed by the two preceding bytes.

    A split is safe before a space or newline that does not follow whitespace, and before
    punctuation that follows a letter.
    """
    ends_with_space, ends_with_letter = np.zeros((2, 256, 256), bool)
    for character in map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1)):
        encoded = character.encode()
        if character.isspace():
            ends_with_space[(..., *encoded[-2:])] = True
        elif character.isalpha() and len(encoded) <= 2:
            ends_with_letter[(..., *encoded)] = True
    return {_BLANKS: ~ends_with_space, _PUNCTUATION: ends_with_letter}


def _splits_at_words(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    delimiters = {*_BLANKS, *_PUNCTUATION}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not definition["model"].get("dropout")
        and not any(
            token["rstrip"]
            or token["single_word"]
            or delimiters.intersection(token["content"])
            for token in definition["added_tokens"]
        )
    )
