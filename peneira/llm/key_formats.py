"""Detect private keys in decoded bytes by their binary structure."""

import re

_OPENSSH_MAGIC = b"openssh-key-v1\0"
_DER_CONSTRUCTED = 0x20
_MAX_DEPTH = 8
# Symbols for the relevant DER tags: integer, bit string, octet string and object identifier.
_DER_TAG_SYMBOLS = {0x02: "I", 0x03: "B", 0x04: "S", 0x06: "O"}
_PRIVATE_KEY_STRUCTURE_PATTERN = re.compile(
    r"""
      \(I{9}(\(.*\))?\)              # RSA, RFC 8017
    | \(I{6}\)                       # DSA
    | \(IS(\(.*\))?\)                # elliptic curve, RFC 5915
    | \(I\(O.*\)S.*\)                # PKCS #8, RFC 5958
    | \(\(O\(.*\)\)S\)               # encrypted PKCS #8
    """,
    re.VERBOSE,
)
_MAX_STRUCTURE_LENGTH = 200


def is_private_key(data: bytes) -> bool:
    """Check for an OpenSSH or DER private key. Public keys, certificates and random bytes do not match."""
    if data.startswith(_OPENSSH_MAGIC):
        return _is_openssh_key(memoryview(data)[len(_OPENSSH_MAGIC) :])
    structure = (
        _parse_der_structure(memoryview(data), _MAX_DEPTH)
        if data.startswith(b"\x30")
        else None
    )
    return bool(structure and _PRIVATE_KEY_STRUCTURE_PATTERN.fullmatch(structure))


def _parse_der_structure(data: memoryview, max_depth: int) -> str | None:
    """Return the nested DER structure, such as ``(I(O?)S)``, or None if a length is invalid or a limit is exceeded."""
    structure = ""
    while data:
        if len(data) < 2 or not max_depth or len(structure) > _MAX_STRUCTURE_LENGTH:
            return None
        tag, length, header_size = data[0], data[1], 2
        if length & 0x80:
            header_size += length & 0x7F
            length = int.from_bytes(data[2:header_size])
        if header_size + length > len(data):
            return None
        content = data[header_size : header_size + length]
        data = data[header_size + length :]
        if not tag & _DER_CONSTRUCTED:
            structure += _DER_TAG_SYMBOLS.get(tag, "?")
        elif (nested := _parse_der_structure(content, max_depth - 1)) is None:
            return None
        else:
            structure += f"({nested})"
    return structure


def _is_openssh_key(data: memoryview) -> bool:
    """Check that `data` is exactly six fields: cipher, KDF, KDF options, key count, one public and one private key."""
    offset = 0
    for is_length_prefix in (True, True, True, False, True, True):
        offset += 4 + is_length_prefix * int.from_bytes(data[offset : offset + 4])
    return offset == len(data)
