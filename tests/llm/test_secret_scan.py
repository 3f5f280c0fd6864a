"""All keys, tokens and passwords in this module are synthetic test data and grant no access."""

import re
from base64 import b64encode, encodebytes, urlsafe_b64encode
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siftyard.llm.key_formats import private_key
from siftyard.llm.queries import leaked_secrets
from siftyard.llm.secret_scan import find_secrets, find_secrets_in_text
from tests.llm.corpora import (
    assert_passes_columns_through,
    documents,
    read_sample_texts,
)

PATTERNS = {
    "assign": "(?ia)(password|passwd|secret|token|api_?key)"
    r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "()(AKIA[A-Z0-9]+)",
    "hex": "()([0-9a-f]+)",
}
TEXT_FRAGMENTS = [
    "Token",
    "api_KEY",
    "paſſwd",
    "secret",
    *" \"':=\né",
    "AKIA",
    "Z9Z9Z9",
    "09af" * 4,
]


def random_bytes(size):
    return Random(size).randbytes(size)


def encode_der(tag, *parts):
    body = b"".join(parts)
    length_bytes = (
        bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    )
    return bytes([tag]) + length_bytes + body


def integers(*values):
    return b"".join(
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1)) for value in values
    )


def encode_ssh_strings(*strings):
    return b"".join(len(value).to_bytes(4) + value for value in strings)


def token(header, signature_size):
    parts = header.encode(), b'{"sub":"nobody"}', random_bytes(signature_size)
    return ".".join(urlsafe_b64encode(part).decode().rstrip("=") for part in parts)


P, Q = 2**521 - 1, 2**607 - 1
ED25519 = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
PBES2 = encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d")))
KEYS = {
    "pkcs1": encode_der(
        0x30, integers(0, P * Q, 65_537, 3**500, P, Q, 5**99, 7**99, 11**99)
    ),
    "sec1": encode_der(0x30, integers(1), encode_der(4, random_bytes(32))),
    "pkcs8": encode_der(
        0x30, integers(0), ED25519, encode_der(4, encode_der(4, random_bytes(32)))
    ),
    "pkcs8-encrypted": encode_der(0x30, PBES2, encode_der(4, random_bytes(64))),
    "openpgp": b"\x94\x58\x04%b\x16\x09\x2b%b" % (random_bytes(4), random_bytes(80)),
    "openssh": b"openssh-key-v1\0%b\0\0\0\1%b"
    % (
        encode_ssh_strings(b"none", b"none", b""),
        encode_ssh_strings(
            encode_ssh_strings(b"ssh-ed25519", random_bytes(32)),
            b"12341234" + random_bytes(128),
        ),
    ),
}


def find_secrets_by_regex(text):
    spans = [
        (kind, *match.span())
        for (kind, pattern), min_length in zip(PATTERNS.items(), (8, 16, 32))
        for match in re.finditer(pattern, text)
        if len(match[2]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_validated_secrets(text):
    return [
        (span.format, text[span.start : span.end])
        for span in find_secrets_in_text(text)
        if span.format
    ]


def test_report_matches_regex_reference(spark, sample_dir):
    expected = []
    for doc_id, text in read_sample_texts(sample_dir).items():
        spans = find_secrets_by_regex(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        expected.append(
            (doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized)
        )
    assert sorted(leaked_secrets(spark, sample_dir).collect()) == expected


@settings(max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_regex_reference(text):
    assert [span[:3] for span in find_secrets_in_text(text)] == find_secrets_by_regex(
        text
    )


@pytest.mark.parametrize("name", KEYS)
def test_validates_keys_across_encodings_and_line_wrapping(name):
    wrapped = encodebytes(KEYS[name]).decode().strip()
    for body in (
        wrapped.replace("\n", sep) for sep in ("\n", "\r\n    ", "\\n", " ", "")
    ):
        assert find_validated_secrets(
            f"-----BEGIN KEY-----{body}-----END KEY-----"
        ) == [(name, body)]
        assert find_validated_secrets(
            f"é -----BEGIN KEY-----\n{body}\n-----END KEY-----"
        ) == [(name, body)]
        assert find_validated_secrets(
            f'"-----BEGIN KEY-----\\n{body}\\n-----END KEY-----"'
        ) == [(name, body)]
    double_encoded = b64encode(f"key:\n{wrapped}".encode()).decode()
    for body in (wrapped, KEYS[name].hex().upper(), double_encoded):
        assert find_validated_secrets(f"see {body} for more") == [(name, body)]
    assert find_validated_secrets(f"{wrapped}\nThe next line") == [(name, wrapped)]


@pytest.mark.parametrize("name", KEYS)
def test_rejects_truncated_keys(name):
    assert not any(private_key(KEYS[name][:size]) for size in range(len(KEYS[name])))


def test_finds_keys_among_other_encoded_lines():
    lines = [
        random_bytes(30).hex(),
        *(key.hex() for key in KEYS.values()),
        random_bytes(31).hex(),
    ]
    assert find_validated_secrets("\n".join(lines)) == list(zip(KEYS, lines[1:]))


def test_validation_rejects_false_positives():
    public_key = encode_der(0x30, ED25519, encode_der(3, random_bytes(33)))
    bad_modulus_key = encode_der(
        0x30, integers(0, P * Q + 2, 65_537, 3**500, P, Q, 5, 7, 11)
    )
    non_secrets = [
        b64encode(data).decode()
        for data in (random_bytes(600), public_key, bad_modulus_key)
    ]
    non_secrets += [
        token('{"alg":"HS256"}', 40),
        token('{"typ":"JWT"}', 32),
        "Basic responsibilities",
    ]
    assert find_validated_secrets(" and ".join(non_secrets)) == []


def test_find_secrets_validates_jwt_and_basic_auth(spark):
    jwt = token('{"alg":"RS256"}', 256)
    credentials = b64encode(b"nobody:letmein").decode()
    docs = documents(spark, [f"Bearer {jwt}.", f"Authorization: Basic {credentials}"])
    rows = find_secrets(docs).orderBy("doc_id").collect()
    actual = [
        (s.kind, s.format, row.text[s.start : s.end]) for row in rows for s in row.spans
    ]
    assert actual == [
        ("signed_token", "RS256", jwt),
        ("basic_auth", "user:password", credentials),
    ]


@settings(max_examples=300)
@given(
    st.sampled_from(sorted(KEYS.values())), st.integers(0, 80), st.binary(max_size=4)
)
def test_corrupted_keys_do_not_raise(key, offset, replacement):
    parsed = private_key(key[:offset] + replacement + key[offset + 1 :])
    assert parsed is None or parsed[1] <= len(key) + len(replacement)


@pytest.mark.parametrize(
    "unit", ["A", "ey", "f", "token= ", "QUFB\n" * 20 + "QUFB" * 20]
)
def test_finds_secret_after_long_repetitive_prefix(unit):
    text = unit * (500_000 // len(unit)) + " ; password=correcthorse"
    assert find_secrets_in_text(text)[-1][:3] == ("assign", len(text) - 21, len(text))


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    result = find_secrets(odd_docs)
    assert [row.spans for row in result.collect()] == [[]] * odd_docs.count()
    assert_passes_columns_through(result, besides=["spans"])
    assert find_secrets(no_docs).collect() == []
