"""Detect credentials in text by pattern matching and, where possible, by decoding and validating matches.

Three kinds are detected by pattern alone: `assign` (a value assigned to a name such as password), `access`
(a cloud access key id) and `hex` (a long hexadecimal string). The other kinds are reported only after the
candidate has been decoded and its structure parsed, so false positives are rare:

- `private_key`: base64 or hex, with or without PEM armour, whose nested length-prefixed fields form a private key;
- `jwt`: a token whose JSON header specifies a signing algorithm and whose signature has the expected length;
- `basic_auth`: an HTTP credential that decodes to ``user:password``;
- `encoded`: base64 or hex that decodes to text containing another secret.
"""

import base64
import json
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from peneira.llm.frames import block_udf, with_struct_fields
from peneira.llm.key_formats import is_private_key

PATTERN_KINDS = ("assign", "access", "hex")
_SECRETS_DDL = "secrets array<struct<kind: string, start: bigint, end: bigint>>"
_MAX_DECODE_DEPTH = 2
# Valid JWT signature lengths in bytes, by algorithm (RFC 7518, RFC 8037).
_SIGNATURE_BYTES = {
    "HS256": {32},
    "HS384": {48},
    "HS512": {64},
    "ES256": {64},
    "ES384": {96},
    "ES512": {132},
    "EdDSA": {64, 114},
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), {128, 256, 384, 512}
    ),
}


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add a `secrets` array of `kind`, `start` and `end` (code points, end exclusive), ordered by start.

    A span covers the whole match, so for `assign` it includes the name. Matches of the same kind do not
    overlap. Runs in a single pass without a shuffle, scanning each row's full text independently. Null and
    empty texts have no secrets, and ids may be null or duplicated. Empty input produces an empty result.
    Other columns are preserved unless an output column has the same name.
    """
    return with_struct_fields(
        docs,
        block_udf(
            lambda texts: [(spans,) for spans in _scan_block(texts)], _SECRETS_DDL
        )("text"),
    )


def redact_secrets(docs: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Add `secrets` as in `find_secrets` and replace them in `text` with `placeholder`, merging overlapping spans."""

    def redact(texts: pa.Array) -> list[tuple]:
        texts_with_spans = zip(texts.to_pylist(), _scan_block(texts))
        return [
            (
                (
                    placeholder.join(_iter_non_secret_segments(text, spans))
                    if spans
                    else text
                ),
                spans,
            )
            for text, spans in texts_with_spans
        ]

    return with_struct_fields(
        docs, block_udf(redact, f"text string, {_SECRETS_DDL}")("text")
    )


def _iter_non_secret_segments(
    text: str, spans: list[tuple[str, int, int]]
) -> Iterator[str]:
    last_end = 0
    for _, start, end in spans:
        if start >= last_end:
            yield text[last_end:start]
        last_end = max(last_end, end)
    yield text[last_end:]


def _decode_base64(text: str) -> bytes:
    """Decode base64, ignoring whitespace, escaped line breaks and the backslashes of JSON-escaped slashes."""
    cleaned = re.sub(r"\\+[nr]?|[\s=]", "", text)
    return (
        base64.b64decode(cleaned + "==", altchars="-_")
        if len(cleaned) % 4 != 1
        else b""
    )


def _parse_json_object(data: bytes) -> dict:
    try:
        value = json.loads(data)
    except (ValueError, RecursionError):
        return {}
    return value if isinstance(value, dict) else {}


def _validate_jwt(match: re.Match, _: int) -> str | None:
    algorithm = str(_parse_json_object(_decode_base64(match[1])).get("alg"))
    return (
        "jwt"
        if len(_decode_base64(match[2] or "")) in _SIGNATURE_BYTES.get(algorithm, ())
        else None
    )


def _validate_pem_key(match: re.Match, _: int) -> str | None:
    return "private_key" if is_private_key(_decode_base64(match[1])) else None


def _validate_basic_auth(match: re.Match, _: int) -> str | None:
    return (
        "basic_auth"
        if re.fullmatch(rb"[\w.@-]+:[\x20-\x7E]+", _decode_base64(match[1]))
        else None
    )


def _validate_encoded_secret(match: re.Match, nesting: int) -> str | None:
    is_hex = len(match[0]) % 2 == 0 and re.fullmatch("[0-9A-Fa-f]+", match[0])
    decoded = bytes.fromhex(match[0]) if is_hex else _decode_base64(match[0])
    if is_private_key(decoded):
        return "private_key"
    nested_secrets = (
        _scan(decoded.decode(), _DETECTION_RULES, nesting + 1)
        if nesting < _MAX_DECODE_DEPTH and decoded.isascii()
        else []
    )
    return "encoded" if any(kind != "hex" for kind, _, _ in nested_secrets) else None


class _DetectionRule(NamedTuple):
    """A regex and its validator. `confirm` takes a match and the decode depth, and returns the secret kind or None."""

    pattern: str
    confirm: Callable[[re.Match, int], str | None]


_DETECTION_RULES = (
    _DetectionRule(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match, _: "assign" if len(match[2]) >= 8 else None,
    ),
    _DetectionRule(r"AKIA[A-Z0-9]{12,}", lambda *_: "access"),
    _DetectionRule(r"[0-9a-f]{32,}", lambda *_: "hex"),
    _DetectionRule(
        r"-----BEGIN [A-Z ]+-----([A-Za-z0-9+/=\s\\]+)-----END [A-Z ]+-----",
        _validate_pem_key,
    ),
    # Also match a bare header, so a long string is consumed once instead of rescanned from every possible start.
    _DetectionRule(r"\b(eyJ[\w-]+)(?:\.[\w-]*\.([\w-]+))?", _validate_jwt),
    _DetectionRule(r"(?i)\bbasic ([A-Za-z0-9+/]{8,}={0,2})", _validate_basic_auth),
    _DetectionRule(r"[A-Za-z0-9+/]{24,}={0,2}", _validate_encoded_secret),
)


def _scan_block(texts: pa.Array) -> list[list[tuple[str, int, int]]]:
    """Scan each text for secrets, prefiltering with Arrow's linear-time regex so most texts are never decoded."""
    texts = texts.fill_null("")
    hits_per_text = zip(
        *(
            pc.match_substring_regex(texts, rule.pattern).to_pylist()
            for rule in _DETECTION_RULES
        )
    )
    rules_per_text = (
        [rule for rule, is_hit in zip(_DETECTION_RULES, hits) if is_hit]
        for hits in hits_per_text
    )
    return [
        _scan(text.as_py(), rules, nesting=0) if rules else []
        for text, rules in zip(texts, rules_per_text)
    ]


def _scan(
    text: str, rules: list[_DetectionRule], nesting: int
) -> list[tuple[str, int, int]]:
    matches = (
        (rule, match)
        for rule in rules
        for match in re.finditer(rule.pattern, text, re.ASCII)
    )
    spans, last_end_by_kind = [], {}
    for rule, match in sorted(matches, key=lambda rule_match: rule_match[1].start()):
        if (
            kind := rule.confirm(match, nesting)
        ) and match.start() >= last_end_by_kind.get(kind, 0):
            spans.append((kind, *match.span()))
            last_end_by_kind[kind] = match.end()
    return spans
