"""Tests for secret scanning. All keys, tokens and passwords are synthetic and grant no access."""

import base64
import json
import textwrap

from peneira.llm.secret_scan import PATTERN_KINDS, find_secrets, redact_secrets
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    TextGenerator,
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


def encode_der(tag, *parts):
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def b64(data):
    return base64.b64encode(data).decode()


def encode_pem(label, data):
    return "\n".join(
        [
            f"-----BEGIN {label}-----",
            *textwrap.wrap(b64(data), 64),
            f"-----END {label}-----",
        ]
    )


def make_jwt(header, n_signature_bytes):
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        b"\xfb" * n_signature_bytes,
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def collect_spans(docs_df):
    rows = collect_rows(find_secrets(docs_df).select("doc_id", "secrets"))
    return [
        (doc_id, [tuple(span.values()) for span in spans]) for doc_id, spans in rows
    ]


def test_confirms_only_structurally_valid_candidates(spark):
    der_integer = encode_der(0x02, b"\x01" * 64)
    algorithm = encode_der(0x30, encode_der(0x06, b"\x2a\x03"), encode_der(0x05))
    rsa_key = encode_der(0x30, *[der_integer] * 9)
    ec_key = encode_der(0x30, encode_der(0x02, b"\x01"), encode_der(0x04, b"\x07" * 32))
    pkcs8_key = encode_der(
        0x30, encode_der(0x02, b"\x00"), algorithm, encode_der(0x04, rsa_key)
    )
    fields = [
        len(field).to_bytes(4) + field
        for field in (b"none", b"none", b"", b"public", b"private")
    ]
    openssh_key = b"".join(
        [b"openssh-key-v1\0", *fields[:3], (1).to_bytes(4), *fields[3:]]
    )
    cases = {
        encode_pem("RSA PRIVATE KEY", rsa_key): "private_key",
        encode_pem("PRIVATE KEY", pkcs8_key).replace("\n", "\\n"): "private_key",
        encode_pem("EC PRIVATE KEY", ec_key): "private_key",
        encode_pem("EC PRIVATE KEY", ec_key.replace(b"\x07", b"\xff")).replace(
            "/", "\\/"
        ): "private_key",
        encode_pem("PRIVATE KEY", pkcs8_key).replace("\n", "\\\\n"): "private_key",
        encode_pem("OPENSSH PRIVATE KEY", openssh_key): "private_key",
        b64(pkcs8_key): "private_key",
        ec_key.hex(): "private_key",
        make_jwt({"alg": "HS256"}, 32): "jwt",
        make_jwt({"alg": "RS256", "typ": "JWT"}, 256): "jwt",
        f"Basic {b64(b'someone:made up')}": "basic_auth",
        b64(b"password = made-up-value"): "encoded",
        b64(b"api_key: made-up-value".hex().encode()): "encoded",
        encode_pem("RSA PRIVATE KEY", rsa_key[:-1]): None,
        encode_pem("OPENSSH PRIVATE KEY", openssh_key + b"x"): None,
        encode_pem("PRIVATE KEY", b"put your key here"): None,
        encode_pem(
            "PUBLIC KEY", encode_der(0x30, algorithm, encode_der(0x03, der_integer))
        ): None,
        b64(b"\x30\x00" * 5000): None,
        make_jwt({"alg": "HS256"}, 31): None,
        make_jwt({"alg": ["HS256"]}, 32): None,
        "eyJ.e.y": None,
        "eyJ-" * 500_000 + " eyJa.b.c": None,
        "-----BEGIN KEY-----A\\-----END KEY-----": None,
        "basic understanding": None,
        b64(b"just an ordinary sentence"): None,
    }
    spans_by_id = dict(
        collect_spans(
            create_documents_df(
                spark, [(n, f"\U0001f600 {text} end") for n, text in enumerate(cases)]
            )
        )
    )
    for doc_id, (text, kind) in enumerate(cases.items()):
        confirmed = [
            span for span in spans_by_id[doc_id] if span[0] not in PATTERN_KINDS
        ]
        assert confirmed == ([(kind, 2, 2 + len(text))] if kind else []), text


def test_matches_brute_force_on_secret_patterns_and_edge_cases(spark):
    generator = TextGenerator(14)
    parts = [
        "password",
        "TOKEN",
        "to\u212aen",
        "Api_Key",
        "apikey",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "é\U0001f600",
    ]
    parts += ["AKIA", "ABCDEF", "0123456789abcdef", "abc", "secret=1234"]
    rows = [
        (n, "".join(generator.choices(parts, k=n % 30))) for n in range(3000)
    ] + make_edge_case_rows()
    actual = collect_spans(with_conflicting_columns(create_documents_df(spark, rows)))
    expected = [
        (doc_id, brute_force.find_secrets_by_pattern(text)) for doc_id, text in rows
    ]
    assert {span[0] for _, spans in expected for span in spans} == set(PATTERN_KINDS)
    assert_same_rows(
        [
            (doc_id, [span for span in spans if span[0] in PATTERN_KINDS])
            for doc_id, spans in actual
        ],
        expected,
    )


def test_handles_corrupted_keys_and_tokens(spark):
    generator = TextGenerator(16)
    ec_key = encode_der(0x30, encode_der(0x02, b"\x01"), encode_der(0x04, b"\x07" * 32))
    valid_secrets = [
        encode_pem("EC PRIVATE KEY", ec_key),
        ec_key.hex(),
        make_jwt({"alg": "HS256"}, 32),
        f"Basic {b64(b'no:body')}",
    ]

    def corrupt(text):
        return "".join(
            (
                generator.choice(["", *"\\=-_/. nA0é"])
                if generator.random() < 0.02
                else char
            )
            for char in text
        )

    rows = [(n, corrupt(generator.choice(valid_secrets))) for n in range(8000)]
    spans_by_id = dict(collect_spans(create_documents_df(spark, rows)))
    assert all(
        0 <= start < end <= len(text)
        for doc_id, text in rows
        for _, start, end in spans_by_id[doc_id]
    )


def test_overlapping_secrets_are_redacted_once(spark):
    docs_df = create_documents_df(
        spark, [(1, f"é token={'ab' * 20}, AKIA{'X' * 16}"), (2, "nothing"), (3, None)]
    )
    assert_same_rows(
        redact_secrets(docs_df).select("text"),
        [("é [SECRET], [SECRET]",), ("nothing",), (None,)],
    )


def test_handles_empty_input(spark):
    assert find_secrets(create_documents_df(spark, [])).collect() == []
