"""Structural validation of decoded bytes as private keys or JSON Web Tokens."""

import json
import math
import re

_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# OpenPGP secret-key packet tag byte -> size of its length field in bytes (None if variable).
_OPENPGP_SECRET_KEY_TAGS = {0x94: 1, 0x95: 2, 0x96: 4, 0xC5: None}
# OpenPGP algorithms whose public key starts with a multiprecision integer (MPI) or a curve OID.
_OPENPGP_MODULAR = (1, 2, 3, 16, 17)
_OPENPGP_CURVED = (18, 19, 22)
_FIRST_BYTES = {_SEQUENCE, _OPENSSH_MAGIC[0], *_OPENPGP_SECRET_KEY_TAGS}
# Valid JWT signature sizes in bytes, by algorithm (RFC 7518, RFC 8037).
_SIGNATURE_SIZES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
}
_RSA_ALGORITHM = re.compile("[RP]S(256|384|512)")
_RSA_SIGNATURE_SIZES = range(128, 1_025, 32)


def has_key_prefix(prefix: bytes) -> bool:
    """Check whether ``prefix`` could start a private key, before decoding the rest."""
    return bool(prefix) and prefix[0] in _FIRST_BYTES


def private_key(data: bytes) -> tuple[str, int] | None:
    """Return the format and length of the private key at the start of ``data``, or None."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return "openssh", _openssh_length(data)
        if data and data[0] in _OPENPGP_SECRET_KEY_TAGS:
            return "openpgp", _openpgp_length(data)
        tag, body, length = _read_der_element(data, 0)
        key_format = tag == _SEQUENCE and _detect_der_format(body)
        return (key_format, length) if key_format else None
    except ValueError:
        return None


def detect_token_algorithm(header: bytes, signature: bytes) -> str | None:
    """Return the JWT header's algorithm if the signature size is valid for it, otherwise None."""
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return None
    algorithm = str(fields.get("alg")) if isinstance(fields, dict) else ""
    is_rsa = _RSA_ALGORITHM.fullmatch(algorithm)
    valid_sizes = (
        _RSA_SIGNATURE_SIZES if is_rsa else _SIGNATURE_SIZES.get(algorithm, [])
    )
    return algorithm if len(signature) in valid_sizes else None


def _detect_der_format(body: bytes) -> str | None:
    """Return the private key format of a DER sequence (RFC 8017, 5915, 5958).

    Anything else, including a public key, returns None.
    """
    tags, values = _parse_der_elements(body)
    has_version = tags[:1] == [_INTEGER] and values[0] in (b"\0", b"\1")
    if has_version and tags[:9] == [_INTEGER] * 9:
        modulus, *primes = (int.from_bytes(values[i]) for i in (1, 4, 5))
        return "pkcs1" if min(primes) > 1 and modulus % math.prod(primes) == 0 else None
    if has_version and tags == [_INTEGER] * 6 and len(values[1]) >= 64:
        return "dsa"
    if has_version and tags[1:2] == [_OCTETS] and 20 <= len(values[1]) <= 66:
        return "sec1"
    if (
        has_version
        and tags[1:3] == [_SEQUENCE, _OCTETS]
        and _parse_algorithm_oid(values[1])
    ):
        inner_tags, _ = _parse_der_elements(values[2])
        return "pkcs8" if len(inner_tags) == 1 else None
    if tags == [_SEQUENCE, _OCTETS] and _parse_algorithm_oid(values[0]).startswith(
        _PASSWORD_SCHEMES
    ):
        return "pkcs8-encrypted"
    return None


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    tags, values = _parse_der_elements(identifier)
    return values[0] if tags[:1] == [_OBJECT_ID] else b""


def _parse_der_elements(body: bytes) -> tuple[list[int], list[bytes]]:
    """Parse consecutive DER elements into tags and values. They must span ``body`` exactly."""
    tags, values, offset = [], [], 0
    while offset < len(body):
        tag, value, offset = _read_der_element(body, offset)
        tags.append(tag)
        values.append(value)
    return tags, values


def _read_der_element(data: bytes, offset: int) -> tuple[int, bytes, int]:
    (tag, size), offset = _read_bytes(data, offset, 2)
    if size & 0x80:
        length_bytes, offset = _read_bytes(data, offset, size & 0x7F)
        size = int.from_bytes(length_bytes)
    return tag, *_read_bytes(data, offset, size)


def _openssh_length(data: bytes) -> int:
    """Parse the cipher, KDF, public keys and private section, and return the total length."""
    cipher, offset = _read_ssh_string(data, len(_OPENSSH_MAGIC))
    for _ in ("derivation", "its options"):
        _, offset = _read_ssh_string(data, offset)
    key_count_bytes, offset = _read_bytes(data, offset, 4)
    for _ in range(int.from_bytes(key_count_bytes)):
        public_key, offset = _read_ssh_string(data, offset)
        _read_ssh_string(public_key, 0)
    section, offset = _read_ssh_string(data, offset)
    if len(section) < 8 or (cipher == b"none" and section[:4] != section[4:8]):
        raise ValueError("the check numbers of the private section differ")
    return offset


def _openpgp_length(data: bytes) -> int:
    """Return the length of a version 4 secret-key packet (RFC 4880).

    The packet is validated only up to its first public key field.
    """
    if length_width := _OPENPGP_SECRET_KEY_TAGS[data[0]]:
        length_bytes, offset = _read_bytes(data, 1, length_width)
        size = int.from_bytes(length_bytes)
    else:
        (first, second), _ = _read_bytes(data, 1, 2)
        size, offset = (
            (first, 2) if first < 192 else ((first - 192 << 8) + second + 192, 3)
        )
    packet, end = _read_bytes(data, offset, size)
    (version, *_, algorithm, high, low, leading_byte), _ = _read_bytes(packet, 0, 9)
    num_bits = high << 8 | low
    is_mpi = (
        1_024 <= num_bits <= 8 * size
        and leading_byte.bit_length() == (num_bits - 1) % 8 + 1
    )
    is_curve = 5 <= high <= 10 and low in (0x2A, 0x2B)
    is_valid = (
        algorithm in _OPENPGP_MODULAR
        and is_mpi
        or algorithm in _OPENPGP_CURVED
        and is_curve
    )
    if version != 4 or not is_valid:
        raise ValueError("the packet holds no key")
    return end


def _read_ssh_string(data: bytes, offset: int) -> tuple[bytes, int]:
    length_bytes, offset = _read_bytes(data, offset, 4)
    return _read_bytes(data, offset, int.from_bytes(length_bytes))


def _read_bytes(data: bytes, offset: int, size: int) -> tuple[bytes, int]:
    if offset + size > len(data):
        raise ValueError("a length reaches past the end")
    return data[offset : offset + size], offset + size
