"""PII detection using regex patterns and a semi-Markov conditional random field (CRF).

Patterns match fixed-format entities. The CRF uses token shape and context to detect names,
addresses, dates of birth, ID and account numbers, and nonstandard formats of the other kinds.
"""

import textwrap
from collections.abc import Collection, Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from siftyard.llm.frames import map_text_blocks, text_column, with_struct_fields
from siftyard.llm.pii_examples import Example, generate_seed_examples
from siftyard.llm.pii_patterns import PATTERN_KINDS, Entity, find_pattern_entities
from siftyard.llm.redaction import redact_texts
from siftyard.llm.sampling import sample_texts
from siftyard.llm.semi_crf import SemiCrf, fit_semi_crf
from siftyard.llm.span_features import Tokens

KINDS = (*PATTERN_KINDS, "name", "address", "birth_date", "national_id", "iban")
# Minimum and maximum digit count for each entity kind, enforced regardless of context.
DIGIT_BOUNDS = {
    "email": (0, 254),
    "ip": (1, 32),
    "card": (13, 19),
    "phone": (7, 15),
    "name": (0, 0),
    "address": (0, 24),
    "birth_date": (1, 8),
    "national_id": (5, 18),
    "iban": (10, 32),
}

# Numeric tables produce many candidate spans per token, so blocks are smaller here than elsewhere.
# Longer texts are decoded in chunks, each with a margin of context on both sides.
_BLOCK_BYTES, _MARGIN = 1 << 16, 1 << 11
_LINE_WIDTH = 200
_RESULT_SCHEMA = (
    "spans array<struct<kind:string, start:int, end:int, by_pattern:boolean>>"
)


def train_pii(
    docs: DataFrame,
    annotated: Iterable[Example] = (),
    *,
    text: str = "text",
    sample_rows: int = 1_000,
    sample_bytes: int = 1 << 17,
) -> SemiCrf:
    """Train the CRF on the seed examples, the ``annotated`` texts and a sample of the corpus.

    The sample is limited to ``sample_rows`` texts and ``sample_bytes``. It is labelled by the
    patterns alone and provides in-domain negative examples. If the corpus contains many names,
    pass annotated texts from it and set ``sample_rows`` to 0.
    """
    sample = sample_texts(docs, text=text, max_rows=sample_rows, max_bytes=sample_bytes)
    paragraphs = (paragraph for doc in sample for paragraph in doc.splitlines())
    lines = [
        line
        for paragraph in paragraphs
        for line in textwrap.wrap(paragraph, _LINE_WIDTH)
    ]
    corpus_examples = ((line, find_pattern_entities(line)) for line in lines)
    return fit_pii([*generate_seed_examples(lines), *annotated, *corpus_examples])


def fit_pii(examples: Sequence[Example]) -> SemiCrf:
    """Fit the CRF on fully annotated texts. Entities that match no candidate span are ignored."""
    tokens = Tokens([text for text, _ in examples])
    candidates = tokens.candidates()
    bounds = (
        tokens.starts[candidates.starts].tolist(),
        tokens.ends[candidates.ends - 1].tolist(),
    )
    row_by_span = {span: row for row, span in enumerate(zip(*bounds))}
    labels = np.zeros((len(row_by_span), len(KINDS)), bool)
    for offset, (_, entities) in zip(tokens.characters.bounds.tolist(), examples):
        prev_end = 0
        for kind, start, end, *_ in sorted(entities, key=lambda entity: entity[1]):
            if start >= prev_end and (offset + start, offset + end) in row_by_span:
                labels[row_by_span[offset + start, offset + end], KINDS.index(kind)] = (
                    True
                )
                prev_end = end
    return fit_semi_crf(candidates, labels)


def find_pii(docs: DataFrame, model: SemiCrf, *, text: str = "text") -> DataFrame:
    """Add ``spans``, with the ``kind``, ``start``, ``end`` and ``by_pattern`` of each PII entity.

    Offsets are end-exclusive and measured in code points. Spans are ordered by ``KINDS``, then by
    start. Pattern matches are always kept, and model predictions that overlap them are dropped.
    Null or empty texts have no spans, and each row is scanned independently.
    """

    def scan(texts: list[str]) -> list[tuple[list[Entity]]]:
        return [(spans,) for spans in _scan_texts(model, texts)]

    return with_struct_fields(
        docs, map_text_blocks(scan, text_column(text), _RESULT_SCHEMA, _BLOCK_BYTES)
    )


def redact_pii(
    docs: DataFrame,
    model: SemiCrf,
    *,
    text: str = "text",
    kinds: Collection[str] = KINDS,
) -> DataFrame:
    """Replace the ``find_pii`` spans of the given ``kinds`` with placeholders such as ``[EMAIL]``.

    No columns are added. Null texts and texts without matching spans are unchanged.
    """
    if unknown := set(kinds) - set(KINDS):
        raise ValueError(f"{sorted(unknown)} are not among the kinds {KINDS}")

    def scan(texts: list[str]) -> list[list[Entity]]:
        return [
            [span for span in spans if span.kind in kinds]
            for spans in _scan_texts(model, texts)
        ]

    return redact_texts(docs, text, scan, _BLOCK_BYTES)


def predict_entities(model: SemiCrf, texts: Sequence[str]) -> list[list[Entity]]:
    """Return the entities in the highest-scoring labelling of each text."""
    tokens = Tokens(texts)
    entities = [[] for _ in texts]
    candidates = tokens.candidates()
    min_digits, max_digits = np.array([DIGIT_BOUNDS[kind] for kind in KINDS]).T
    digits = tokens.digit_counts(candidates)[:, None]
    for row, kind in model.decode(
        candidates, (min_digits <= digits) & (digits <= max_digits)
    ):
        span = (
            tokens.starts[candidates.starts[row]],
            tokens.ends[candidates.ends[row] - 1],
        )
        doc_id = tokens.characters.owners(span[0])
        entities[doc_id].append(
            Entity(KINDS[kind], *(span - tokens.characters.bounds[doc_id]).tolist())
        )
    return entities


def _scan_texts(model: SemiCrf, texts: list[str]) -> list[list[Entity]]:
    predictions = (
        predict_entities(model, texts)
        if len(texts) > 1
        else [_predict_in_chunks(model, *texts)]
    )
    return list(map(_merge_with_pattern_entities, texts, predictions))


def _predict_in_chunks(model: SemiCrf, text: str) -> list[Entity]:
    entities = []
    for chunk_start in range(0, len(text), _BLOCK_BYTES):
        offset = max(0, chunk_start - _MARGIN)
        chunk_end = chunk_start + _BLOCK_BYTES
        for kind, start, end, _ in predict_entities(
            model, [text[offset : chunk_end + _MARGIN]]
        )[0]:
            if (
                max(chunk_start, entities[-1].end if entities else 0)
                <= offset + start
                < chunk_end
            ):
                entities.append(Entity(kind, offset + start, offset + end))
    return entities


def _merge_with_pattern_entities(text: str, modelled: list[Entity]) -> list[Entity]:
    entities = find_pattern_entities(text)
    covered = np.zeros(len(text), bool)
    for entity in entities:
        covered[entity.start : entity.end] = True
    entities += [
        entity for entity in modelled if not covered[entity.start : entity.end].any()
    ]
    return sorted(entities, key=lambda entity: (KINDS.index(entity.kind), entity.start))
