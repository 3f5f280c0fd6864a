"""Redaction of detected spans, using placeholders that name each span's kind."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from siftyard.llm.arrays import BLOCK_BYTES
from siftyard.llm.frames import column, map_text_blocks, text_column


def redact_spans(text: str, spans: Iterable[tuple]) -> str:
    """Replace each ``(kind, start, end)`` span with ``[KIND]``. End offsets are exclusive.

    Overlapping spans merge into one placeholder, named after the earliest span (longest on ties).
    """
    parts, offset = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= offset:
            parts += text[offset:start], f"[{kind.upper()}]"
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])


def redact_texts(
    docs: DataFrame,
    text: str,
    scan: Callable[[list[str]], Sequence[Sequence[tuple]]],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Redact a text column using the spans that ``scan`` returns for each text in a block.

    Only modified texts are sent back from Python; all other values, including nulls, are unchanged.
    """

    def redact_block(texts: list[str]) -> list[tuple[str | None]]:
        scanned = zip(texts, scan(texts))
        return [
            (redact_spans(content, spans) if spans else None,)
            for content, spans in scanned
        ]

    redacted = map_text_blocks(
        redact_block, text_column(text), "text string", block_bytes
    )["text"]
    return docs.withColumn(text, coalesce(redacted, column(text)))
