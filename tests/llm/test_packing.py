import heapq
import json
import os
import struct
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from peneira.llm.packing import assemble_sequences, pack_pieces, plan_patterns
from peneira.llm.tokens import Encoder, tokenize_into_pieces
from tests.comparison import assert_same_rows, collect_rows
from tests.frames import create_df
from tests.llm import brute_force
from tests.llm.corpus import (
    TextGenerator,
    create_documents_df,
    with_conflicting_columns,
)

CHUNK_SCHEMA = "doc_id long, start long, length long, token_ids binary"


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizer(name):
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        " ",
        "\u3000",
        "\x85",
        "\x1c",
        "\x00",
        "é",
        "ß",
        "中",
        "\U0001f600",
    ]
    parts += ["the", "ing", "'s", "'", "ll", "12", ".", "<|endoftext|>", "<|"]
    generator = TextGenerator(6)
    encoder = Encoder(Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8"))
    for texts in (
        [None, ""],
        [" "],
        [
            "".join(generator.choices(parts, k=generator.randrange(14)))
            for _ in range(20_000)
        ],
    ):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            brute_force.tokenizer(name).encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected


def read_byte_bpe_json():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")


def assert_matches_tokenizer(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_tokenizes_each_word_once_regardless_of_trailing_punctuation():
    words = [
        f" {stem}{suffix}"
        for stem in ("read", "café", "слово")
        for suffix in ("", "ing", "ers", "ability")
    ]
    encoder = Encoder(read_byte_bpe_json())
    tokenizer = encoder.tokenizer
    spy = encoder.tokenizer = Mock(wraps=tokenizer)
    assert_matches_tokenizer(
        encoder,
        tokenizer,
        ["".join(word + punctuation for word in words for punctuation in ".,;:!?)*")],
    )
    batch_input = "".join(
        part
        for call in spy.encode_batch_fast.call_args_list
        for part in call.args[0][0]
    )
    model_input = "".join(call.args[0] for call in spy.model.tokenize.call_args_list)
    assert "read" not in batch_input
    assert 1 <= model_input.count("read") <= 4


def test_encoder_matches_tokenizer_across_unicode_scripts():
    # Synthetic texts: every Basic Multilingual Plane character between letters and punctuation, and random token sequences.
    encoder = Encoder(read_byte_bpe_json())
    generator = TextGenerator(8)
    tokenizer = Tokenizer.from_str(read_byte_bpe_json())
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x10000)])
    tokens = [
        tokenizer.decode([token_id], skip_special_tokens=False)
        for token_id in range(tokenizer.get_vocab_size())
    ]
    assert_matches_tokenizer(
        encoder, tokenizer, [f"a{char}s {char}.){char}\n\n" for char in characters]
    )
    assert_matches_tokenizer(
        encoder,
        tokenizer,
        [token + "".join(generator.choices(tokens, k=2)) for token in tokens],
    )
    for text in ("a", "ab", "abc", "é", "."):
        assert_matches_tokenizer(encoder, tokenizer, [text])


@pytest.mark.parametrize(
    ("added", "ignore_merges"), [(["ead"], False), (["d.r", "[X]"], False), ([], True)]
)
def test_does_not_split_added_tokens_or_whole_word_vocab_entries(added, ignore_merges):
    config = json.loads(read_byte_bpe_json())
    config["model"]["ignore_merges"] = ignore_merges
    config["model"]["vocab"]["qzxj"] = len(config["model"]["vocab"])
    tokenizer = Tokenizer.from_str(json.dumps(config))
    tokenizer.add_tokens(added)
    assert_matches_tokenizer(
        Encoder(tokenizer.to_str()),
        tokenizer,
        ["qzxj", "we read.read a[X]b, reading<|endoftext|>"],
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_packing_plan_matches_worst_fit_decreasing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        heapq.heappush(
            pack_lengths,
            length
            + (
                heapq.heappop(pack_lengths)
                if pack_lengths and pack_lengths[0] + length <= 32
                else 0
            ),
        )
    planned_packs = [
        pattern for pattern, count in plan_patterns(histogram, 32) for _ in range(count)
    ]
    assert sorted(map(sum, planned_packs)) == sorted(pack_lengths)
    assert (
        Counter(length for pattern in planned_packs for length in pattern) == histogram
    )


def test_packing_plan_size_is_bounded_for_large_corpus():
    assert (
        len(
            plan_patterns({length: 10**12 // length for length in range(1, 1025)}, 1024)
        )
        <= 2 * 1024
    )


def test_packs_every_token_exactly_once(spark):
    generator = TextGenerator(7)
    rows = [(n, generator.text(generator.randrange(40))) for n in range(400)]
    rows += [
        (400, None),
        (401, ""),
        (402, " a" * 63),
        (403, " a" * 64),
        (404, generator.text(30_000)),
    ]
    rows += [(None, "x"), rows[9]]
    chunks_df = tokenize_into_pieces(
        with_conflicting_columns(create_documents_df(spark, rows)), 64
    )
    packed_df = pack_pieces(
        chunks_df.withColumns({"rank": lit("mine"), "offset": lit("replaced")}), 64
    )
    actual = collect_rows(
        packed_df.select(*chunks_df.columns, "rank", "sequence_id", "offset", "length")
    )
    assert_same_rows(
        [row[:6] for row in actual],
        [(*row, "mine") for row in brute_force.tokenize_into_chunks(rows, 64)],
    )
    lengths = brute_force.compute_sequence_lengths([row[6:] for row in actual], 64)
    assert sum(lengths) > 0.99 * 64 * len(lengths)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    def encode_ids(*token_ids):
        return struct.pack(f"<{len(token_ids)}I", *token_ids)

    chunks_df = create_df(
        spark,
        CHUNK_SCHEMA,
        [
            (n, 0, length, encode_ids(*[n] * length))
            for n, length in {1: 7, 2: 5, 3: 4}.items()
        ],
    )
    sequences_df = assemble_sequences(
        pack_pieces(chunks_df, 8), 8, pad_id=70_000
    ).select("n_tokens", "token_ids")
    assert_same_rows(
        sequences_df,
        [
            (7, encode_ids(*[1] * 7, 70_000)),
            (5, encode_ids(*[2] * 5, *[70_000] * 3)),
            (4, encode_ids(3, 3, 3, 3)),
        ],
    )
    [sequence] = assemble_sequences(pack_pieces(chunks_df, 16), 16).collect()
    assert sequence.token_ids == encode_ids(*[1] * 7, *[2] * 5, *[3] * 4)
    assert [(chunk.offset, chunk.doc_id) for chunk in sequence.pieces] == [
        (0, 1),
        (7, 2),
        (12, 3),
    ]


def test_rejects_oversized_chunk(spark):
    with pytest.raises(ValueError, match="1 to 8"):
        pack_pieces(create_df(spark, CHUNK_SCHEMA, [(1, 0, 9, None)]), 8)


def test_handles_empty_input(spark):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_into_pieces(create_documents_df(spark, [])))
        ).collect()
        == []
    )
