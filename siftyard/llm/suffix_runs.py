"""Sorted suffix runs: extraction from texts, front coding and duplicate detection.

A *window* is any substring of the target length. Its *anchor* is the position within it where the
hash of the next few bytes is smallest, so equal windows have their anchors at equal offsets
(winnowing; Schleimer, Wilkerson and Aiken, 2003). Only suffixes that start at anchors are sorted.
Each record stores enough bytes before and after its anchor to cover the windows anchored there.
Every window thus belongs to exactly one record, and bytewise comparison finds every duplicate.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from siftyard.llm.arrays import GOLDEN, sizes_to_offsets, find_runs, hash_integers
from siftyard.llm.loser_tree import merge_runs

ANCHOR_BYTES = 16
# The byte range ``[start, end)`` of the document with the key ``(id, variant)``.
SPAN_DTYPE = np.dtype(
    [("id", "<i8"), ("variant", "<i8"), ("start", "<i4"), ("end", "<i4")]
)

_NUMERIC_FIELDS = {
    "id": "<i8",
    "variant": "<i8",
    "position": "<i4",
    "route": "<u4",
    "ahead": "<u2",
    "behind": "<u2",
    "shared": "<u2",
}
_WINDOW_BATCH_SIZE = 1 << 16
_OFFSET_MASK = np.uint64((1 << 20) - 1)


@dataclass(frozen=True)
class SuffixRuns:
    """Operations on arrays of suffix records, for windows of ``length`` bytes.

    A record has ``ahead`` bytes of ``suffix`` and ``behind`` bytes of preceding ``context``, the
    latter stored in reverse. In a sorted run, ``shared`` is the longest common prefix (LCP) length
    with the previous record. Records that share a window have the same ``route`` (partition key).
    """

    length: int

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor from the start of its window."""
        return self.length - ANCHOR_BYTES

    @property
    def dtype(self) -> np.dtype:
        """The structured dtype of a suffix record."""
        byte_fields = [
            ("suffix", "u1", (self.length,)),
            ("context", "u1", (self.reach,)),
        ]
        return np.dtype([*_NUMERIC_FIELDS.items(), *byte_fields])

    def cut(
        self,
        content: np.ndarray,
        offsets: np.ndarray,
        ids: np.ndarray,
        variants: np.ndarray,
        hot_routes: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield the suffix records of concatenated texts in batches of bounded size.

        A window whose anchor maps to a hot route gets its own record, routed by a hash of all its
        bytes. This avoids skew by spreading a common phrase with varying contexts over all buckets.
        """
        for chunk_start in range(0, len(content) - self.length + 1, _WINDOW_BATCH_SIZE):
            chunk = content[
                chunk_start : chunk_start + _WINDOW_BATCH_SIZE + self.length - 1
            ]
            min_hashes = self._least_hashes(chunk)
            boundary_range = np.searchsorted(
                offsets, [chunk_start + 1, chunk_start + len(chunk)]
            )
            for boundary in offsets[slice(*boundary_range)] - chunk_start:
                min_hashes[max(0, boundary - self.length + 1) : boundary] = 0
            starts, ends = find_runs(min_hashes)
            anchors = (min_hashes[starts] & _OFFSET_MASK).astype(np.intp) - 1
            routes = hash_integers(min_hashes[starts] & ~_OFFSET_MASK).astype(np.uint32)

            is_hot = np.searchsorted(hot_routes, routes, "right") > np.searchsorted(
                hot_routes, routes
            )
            hot_starts = np.flatnonzero(min_hashes)[np.repeat(is_hot, ends - starts)]
            records = self._records(
                chunk,
                np.concatenate([anchors[~is_hot], hot_starts]),
                np.concatenate([starts[~is_hot], hot_starts]),
                np.concatenate([ends[~is_hot] - 1, hot_starts]),
            )
            num_anchored = len(records) - len(hot_starts)
            records["route"][:num_anchored] = routes[~is_hot]
            records["route"][num_anchored:] = content_hashes(records[num_anchored:])
            positions = records["position"].astype(np.int64) + chunk_start
            doc_indices = np.searchsorted(offsets, positions, "right") - 1
            records["id"], records["variant"] = ids[doc_indices], variants[doc_indices]
            records["position"] = positions - offsets[doc_indices]
            yield records

    def sort(self, records: np.ndarray) -> np.ndarray:
        """Sort records by suffix into a single run with LCP lengths."""
        order, lcp = _sort_with_prefix_lengths(records["suffix"], records["ahead"])
        run = records.take(order)
        run["shared"] = lcp
        return run

    def split(
        self, run: np.ndarray, partition_ids: np.ndarray
    ) -> Iterator[tuple[int, bytes]]:
        """Partition a sorted run, yielding each partition's ID and compressed, front-coded run."""
        order = np.argsort(partition_ids, kind="stable")
        compressor = zstandard.ZstdCompressor(level=3)
        for start, end in zip(*find_runs(partition_ids[order] + 1)):
            part = run.take(order[start:end])
            part["shared"] = _common_prefix_lengths(part["suffix"], part["ahead"])
            tails = part["suffix"][
                _range_mask(part["shared"], part["ahead"], self.length)
            ]
            contexts = part["context"][_range_mask(0, part["behind"], self.reach)]
            fields = [
                np.array(len(part), "<i8"),
                *(part[name] for name in _NUMERIC_FIELDS),
            ]
            payload = b"".join(field.tobytes() for field in (*fields, tails, contexts))
            yield int(partition_ids[order[start]]), compressor.compress(payload)

    def merge(self, encoded_runs: Sequence[bytes]) -> np.ndarray:
        """Decode front-coded runs and merge them into one sorted run."""
        keys: list[bytes] = []
        decoded_runs = [self._decode(encoded_run, keys) for encoded_run in encoded_runs]
        offsets = sizes_to_offsets([len(decoded_run) for decoded_run in decoded_runs])
        records = np.concatenate([np.zeros(0, self.dtype), *decoded_runs])
        decoded_runs.clear()
        order, lcp = merge_runs(keys, records["shared"].tolist(), offsets.tolist())
        keys.clear()
        run = records.take(order)
        run["shared"] = lcp
        return run

    def repeats(self, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the spans of duplicate windows and a mask of records that hold only duplicates.

        The earliest occurrence of a window in the run does not count as a duplicate.

        Windows that begin ``offset`` bytes before their anchors are equal if their contexts share
        ``offset`` bytes and their suffixes share the remaining length. Both conditions define
        ranges in a sort order, so no bytewise or pairwise record comparison is needed.
        """
        matches_previous = run["shared"] >= ANCHOR_BYTES
        candidate_indices = np.flatnonzero(
            matches_previous | np.roll(matches_previous, -1)
        )
        candidates = run.take(candidate_indices)
        context_order, context_lcp = _sort_with_prefix_lengths(
            candidates["context"], candidates["behind"]
        )
        context_rank = np.argsort(context_order)
        corpus_order = np.lexsort(
            [candidates["position"], candidates["variant"], candidates["id"]]
        )
        min_offsets = self.length - candidates["ahead"][corpus_order]
        max_offsets = candidates["behind"][corpus_order]
        suffix_lcp = candidates["shared"].copy()

        is_duplicate = np.zeros((len(candidates), self.reach + 2), bool)
        for offset in range(self.reach + 1):
            active_rows = corpus_order[
                (min_offsets <= offset) & (offset <= max_offsets)
            ]
            suffix_groups = np.cumsum(suffix_lcp < self.length - offset)[active_rows]
            context_groups = np.cumsum(context_lcp < offset)[context_rank[active_rows]]
            window_keys = suffix_groups * (len(candidates) + 1) + context_groups
            _, first_indices = np.unique(window_keys, return_index=True)
            is_duplicate[np.delete(active_rows, first_indices), offset] = True

        starts, ends = find_runs(is_duplicate.ravel())
        rows, nearest_offsets = np.divmod(starts, is_duplicate.shape[1])
        spans = np.zeros(len(rows), SPAN_DTYPE)
        spans["id"], spans["variant"] = (
            candidates["id"][rows],
            candidates["variant"][rows],
        )
        spans["end"] = candidates["position"][rows] - nearest_offsets + self.length
        spans["start"] = spans["end"] - self.length - (ends - starts - 1)
        is_resolved = np.zeros(len(run), bool)
        is_resolved[candidate_indices] = (
            is_duplicate.sum(axis=1) + self.length
            > candidates["ahead"] + candidates["behind"]
        )
        return merge_spans(spans), is_resolved

    def _least_hashes(self, chunk: np.ndarray) -> np.ndarray:
        """Return each window's anchor hash, with the anchor's 1-based position in the low bits."""
        words = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=(1,)) * np.uint64(
            GOLDEN
        )
        words ^= words >> 32
        min_hashes = (words[:-8] * np.uint64(GOLDEN) + words[8:]) * np.uint64(
            GOLDEN
        ) & ~_OFFSET_MASK
        min_hashes |= np.arange(1, len(min_hashes) + 1, dtype=np.uint64)
        covered = 0
        while step := min(covered + 1, self.reach - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        return min_hashes

    def _records(
        self,
        chunk: np.ndarray,
        anchors: np.ndarray,
        first_starts: np.ndarray,
        last_starts: np.ndarray,
    ) -> np.ndarray:
        """Build one record per anchor, covering windows from ``first_starts`` to ``last_starts``."""
        records = np.zeros(len(anchors), self.dtype)
        records["position"] = anchors
        records["ahead"], records["behind"] = (
            last_starts + self.length - anchors,
            anchors - first_starts,
        )
        padded = np.pad(chunk, (self.reach, self.length))
        segments = sliding_window_view(padded, self.reach + self.length)[anchors]
        contexts = segments[:, : self.reach][:, ::-1]
        suffixes = segments[:, self.reach :]
        records["suffix"] = suffixes * _range_mask(0, records["ahead"], self.length)
        records["context"] = contexts * _range_mask(0, records["behind"], self.reach)
        return records

    def _decode(self, encoded_run: bytes, keys: list[bytes]) -> np.ndarray:
        """Decode a front-coded run into records and append their suffixes to ``keys``."""
        payload = zstandard.decompress(encoded_run)
        run = np.zeros(int.from_bytes(payload[:8], "little"), self.dtype)
        offset = 8
        for name, field_dtype in _NUMERIC_FIELDS.items():
            run[name] = np.frombuffer(payload, field_dtype, len(run), offset)
            offset += run[name].nbytes
        tail_offsets = (
            sizes_to_offsets(run["ahead"] - run["shared"]) + offset
        ).tolist()
        key = b""
        for lcp, start, end in zip(
            run["shared"].tolist(), tail_offsets, tail_offsets[1:]
        ):
            keys.append(key := key[:lcp] + payload[start:end])
        suffixes = np.array(keys[-len(run) :], f"S{self.length}")
        run["suffix"] = suffixes.view(np.uint8).reshape(len(run), -1)
        contexts = np.frombuffer(payload, np.uint8, offset=tail_offsets[-1])
        run["context"][_range_mask(0, run["behind"], self.reach)] = contexts
        return run


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort spans and merge those that overlap or are adjacent within a document."""
    spans = spans[np.lexsort([spans["start"], spans["variant"], spans["id"]])]
    doc_keys = spans[["id", "variant"]]
    # Shift each document into a disjoint range so that one running maximum works for all of them.
    doc_offsets = np.cumsum(doc_keys != np.roll(doc_keys, 1)) << 32
    max_ends = np.maximum.accumulate(doc_offsets + spans["end"])
    is_new_span = np.ones(len(spans), bool)
    is_new_span[1:] = (doc_offsets + spans["start"])[1:] > max_ends[:-1]
    merged = spans[is_new_span]
    merged["end"] = (max_ends - doc_offsets)[np.roll(is_new_span, -1)]
    return merged


def content_hashes(records: np.ndarray) -> np.ndarray:
    """Hash the suffix and context bytes of each record."""
    hashes = np.zeros(len(records), np.uint64)
    if len(records):
        for byte in np.hstack([records["suffix"], records["context"]]).T:
            hashes = hashes * np.uint64(GOLDEN) + byte
    return hash_integers(hashes)


def _range_mask(starts: np.ndarray | int, ends: np.ndarray, width: int) -> np.ndarray:
    columns = np.arange(width, dtype=np.uint16)
    return (columns >= np.reshape(starts, (-1, 1))) & (columns < ends[:, None])


def _sort_with_prefix_lengths(
    rows: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of zero-padded strings and their LCP lengths in that order."""
    order = np.lexsort(
        [sizes, np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()]
    )
    return order, _common_prefix_lengths(rows[order], sizes[order])


def _common_prefix_lengths(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return np.minimum(mismatches.argmax(axis=1), np.minimum(sizes, np.roll(sizes, 1)))
