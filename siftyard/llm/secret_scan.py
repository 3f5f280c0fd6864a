"""Secret scanning, with structural validation of encoded credentials.

Three regexes flag likely secrets. In addition, base64 and hex strings are decoded and reported only
if they parse as a private key, a signed token or Basic auth credentials. This validation excludes
checksums, images, certificates and public keys, which look similar when encoded.
"""

import math
import re
from base64 import b64decode
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from siftyard.llm.frames import map_text_blocks, text_column, with_struct_fields
from siftyard.llm.key_formats import has_key_prefix, private_key, detect_token_algorithm
from siftyard.llm.redaction import redact_texts

PATTERN_KINDS = ("assign", "access", "hex")
CONFIRMED_KINDS = ("private_key", "signed_token", "basic_auth")
KINDS = PATTERN_KINDS + CONFIRMED_KINDS

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_VALUE_LENGTH = 8
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{12,}")
_LOWER_HEX = re.compile("[0-9a-f]{32,}")

# Encoded text may be line-wrapped and indented. Lines can be separated by newlines, JSON-escaped
# newlines or spaces.
_LINE_BREAK = r"(?:\r?\n|(?:\\r)?\\n| )[ \t]*+"
_BASE64_SIGN = r"[\w+/-]"
_HEX_SIGN = "[0-9A-Fa-f]"
_MIN_LINE_LENGTH = 40
# Enough characters for an RSA key of twice the largest size that common tools accept.
_MAX_KEY_LENGTH = 40_000
_SIGNED_TOKEN = re.compile(
    r"(?<![\w-])(e[wy][\w-]{10,}+)\.[\w-]*+\.([\w-]{40,})", re.ASCII
)
_BASIC_AUTH = re.compile(r"\b[Bb]asic ([A-Za-z0-9+/]{12,}={0,2})")
_CREDENTIALS = re.compile(rb"[\w.@+-]+:[!-~]{4,}")
# Linear-time prefilter: a text that does not match cannot contain any of the secrets above.
_PREFILTER_PATTERN = (
    r"(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{32}|[\w+/-]{40}|[Bb]asic "
)
_RESULT_SCHEMA = "spans array<struct<kind:string, start:int, end:int, format:string>>"


class Secret(NamedTuple):
    """The span of a detected secret. ``format`` is its validated format, if any."""

    kind: str
    start: int
    end: int
    format: str | None = None


def find_secrets(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add a ``spans`` column with each secret's ``kind``, ``start``, ``end`` and ``format``.

    Offsets are in code points with exclusive ends, and spans are sorted by start, then kind.
    ``PATTERN_KINDS`` spans have no validated format; they match 8 or more characters assigned to a
    name such as password, a cloud access key, or 32 or more lowercase hex digits. Spans of
    different kinds may overlap. Rows are scanned independently; null or empty texts have no spans.
    """

    def scan_block(texts: list[str]) -> list[tuple[list[Secret]]]:
        return [(spans,) for spans in _scan_texts(texts)]

    return with_struct_fields(
        docs, map_text_blocks(scan_block, text_column(text), _RESULT_SCHEMA)
    )


def redact_secrets(
    docs: DataFrame, *, text: str = "text", kinds: Collection[str] = KINDS
) -> DataFrame:
    """Replace each secret of the given kinds with a placeholder such as ``[PRIVATE_KEY]``.

    Pass ``CONFIRMED_KINDS`` to avoid redacting false positives such as checksums. No column is
    added, and null texts and texts without matching secrets are unchanged.
    """
    if unknown := set(kinds) - set(KINDS):
        raise ValueError(f"{sorted(unknown)} are not among the kinds {KINDS}")

    def scan_block(texts: list[str]) -> list[list[Secret]]:
        return [
            [span for span in spans if span.kind in kinds]
            for spans in _scan_texts(texts)
        ]

    return redact_texts(docs, text, scan_block)


def find_secrets_in_text(text: str) -> list[Secret]:
    """Return the secret spans in a single text, as reported by ``find_secrets``."""
    assignments = (
        match
        for match in _ASSIGNMENT.finditer(text)
        if len(match[2]) >= _MIN_VALUE_LENGTH
    )
    matches_by_kind = zip(
        PATTERN_KINDS,
        (assignments, _ACCESS_KEY.finditer(text), _LOWER_HEX.finditer(text)),
    )
    spans = {
        Secret(kind, *match.span())
        for kind, matches in matches_by_kind
        for match in matches
    }
    return sorted(
        spans.union(_find_confirmed_secrets(text)),
        key=lambda s: (s.start, KINDS.index(s.kind), s),
    )


def _scan_texts(texts: list[str]) -> list[list[Secret]]:
    candidate_mask = pc.match_substring_regex(
        pa.array(texts), _PREFILTER_PATTERN
    ).to_pylist()
    return [
        find_secrets_in_text(text) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def _find_confirmed_secrets(text: str) -> Iterator[Secret]:
    for match in _SIGNED_TOKEN.finditer(text):
        if algorithm := detect_token_algorithm(
            _from_base64(match[1]), _from_base64(match[2])
        ):
            yield Secret("signed_token", *match.span(), algorithm)
    for match in _BASIC_AUTH.finditer(text):
        if _CREDENTIALS.fullmatch(_from_base64(match[1])):
            yield Secret("basic_auth", *match.span(1), "user:password")
    # Mask the dashes in PEM delimiters, which would otherwise match as URL-safe base64.
    masked_text = text.replace("-----", "#####")
    yield from _find_encoded_secrets(
        masked_text, _BASE64_SIGN, _from_base64, bits_per_sign=6
    )
    yield from _find_encoded_secrets(text, _HEX_SIGN, _from_hex, bits_per_sign=4)


def _find_encoded_secrets(
    text: str, char_class: str, decode: Callable[[str], bytes], bits_per_sign: int
) -> Iterator[Secret]:
    """Yield private keys starting on any line of an encoded block, and secrets nested in one."""
    block_pattern = rf"(?:\\n)?{char_class}{{{_MIN_LINE_LENGTH},}}+(?:{_LINE_BREAK}{char_class}++)*+=*"
    line_pattern = re.compile(rf"(?:{_LINE_BREAK})?({char_class}++)=*", re.ASCII)
    for block in re.finditer(block_pattern, text, re.ASCII):
        yield from _scan_encoded_lines(
            list(line_pattern.finditer(text, *block.span())), decode, bits_per_sign
        )


def _scan_encoded_lines(
    lines: list[re.Match], decode: Callable[[str], bytes], bits_per_sign: int
) -> Iterator[Secret]:
    encoded = "".join(line[1] for line in lines)
    line_offsets = list(accumulate((len(line[1]) for line in lines), initial=0))

    def find_end_offset(encoded_start: int, n_bytes: int) -> int:
        """Return the text offset where ``n_bytes`` decoded bytes end, including any padding."""
        encoded_end = encoded_start + math.ceil(8 * n_bytes / bits_per_sign)
        next_line = bisect_left(line_offsets, encoded_end)
        unused = line_offsets[next_line] - encoded_end
        return (
            lines[next_line - 1].end(1) - unused
            if unused
            else lines[next_line - 1].end()
        )

    end = 0
    for line, offset in zip(lines, line_offsets):
        may_start_key = line.start(1) >= end and has_key_prefix(decode(line[1][:4]))
        if may_start_key and (
            key := private_key(decode(encoded[offset : offset + _MAX_KEY_LENGTH]))
        ):
            key_format, size = key
            yield Secret(
                "private_key",
                line.start(1),
                end := find_end_offset(offset, size),
                key_format,
            )
    if not end and decode(encoded[:_MIN_LINE_LENGTH]).isascii():
        for nested in _find_confirmed_secrets(decode(encoded).decode("latin-1")):
            yield nested._replace(
                start=lines[0].start(1), end=find_end_offset(0, nested.end)
            )


def _from_base64(encoded: str) -> bytes:
    encoded = encoded.rstrip("=")
    trimmed = encoded[:-1] if len(encoded) % 4 == 1 else encoded
    return b64decode(trimmed.replace("-", "+").replace("_", "/") + "==")


def _from_hex(encoded: str) -> bytes:
    return bytes.fromhex(encoded[: len(encoded) // 2 * 2])
