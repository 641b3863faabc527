"""Tokenise documents and split them into chunks that fit a training sequence."""

import codecs
import json
import os
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from operator import attrgetter
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from peneira.llm.arrays import (
    split_batches,
    sizes_to_offsets,
    concat_ranges,
    iter_text_blocks,
    to_utf8_bytes,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4
# Larger blocks have relatively fewer distinct words to tokenise, but need about 13 times their size in memory.
_BLOCK_BYTES = 6 << 20
_BYTES_PER_CALL = 4 << 10
_WORDS_PER_STRING = 100
# The BPE merge queue grows with the input length, and so does the cost of each merge.
_PARTS_PER_STRING = 48
_CLOSING_MARKS = punctuation + "\r\n"
# Latin, Greek, Cyrillic, Hebrew, Arabic, kana, Han and Hangul ranges that are letters in any tokenizer's Unicode version.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ʯΑ-ΡΣ-ώЀ-ҁ\u05d0-\u05ea\u0621-\u063a\u0641-\u064aぁ-ゖァ-ヺ一-龥가-힣"
# This byte never occurs in valid UTF-8.
_SEPARATOR = 0xFF
# A byte-level vocabulary maps printable Latin-1 bytes to themselves, and the rest to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


def tokenize_into_pieces(
    docs: DataFrame,
    max_tokens: int = 1024,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each document, append `end_id` and split the ids into chunks of `max_tokens` (the last may be shorter).

    `tokenizer_path` is a `tokenizers` JSON file on the driver and defaults to the byte-level BPE in
    ``$TOKENIZER_DIR``; no special tokens are added. Returns one row per chunk with `doc_id`, `start` (the
    token offset within the document), `length`, `doc_tokens` and `token_ids` (little-endian uint32).

    Null or empty text yields only `end_id`, and long text is never truncated. Rows are tokenised
    independently, even if their ids are null or duplicated. Other columns are ignored.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so tokenizer threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for block in split_batches(batches, _BLOCK_BYTES):
            encoder = encoder or Encoder(tokenizer_json.value)
            ids, offsets = encoder.encode(block["text"])
            yield _split_into_chunks(
                block["doc_id"],
                np.insert(ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                max_tokens,
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, token_ids binary",
    )


def _to_binary_array(data, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, (offsets, data))]
    )


def _get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def _split_into_chunks(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_chunks = -(-doc_tokens // max_tokens)
    doc_idx = np.repeat(np.arange(len(n_chunks)), n_chunks)
    start = concat_ranges(0, n_chunks) * max_tokens
    length = np.minimum(doc_tokens[doc_idx] - start, max_tokens)
    token_ids = _to_binary_array(ids, sizes_to_offsets(length) * ID_BYTES).cast(
        pa.binary()
    )
    columns = [doc_ids.take(doc_idx), start, length, doc_tokens[doc_idx], token_ids]
    return pa.record_batch(
        columns, ["doc_id", "start", "length", "doc_tokens", "token_ids"]
    )


class Encoder:
    """Tokenizer wrapper that returns identical ids, but runs plain byte-level BPE once per distinct word in a block.

    Such a tokenizer never merges across a boundary where a space follows non-whitespace or punctuation
    follows a letter, so texts can safely be split there. Most of the resulting words are alphabetic and
    would not be split further, so they bypass the pre-tokenizer, which costs more than the BPE merges.
    Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab() if self._splits_at_spaces() else {}
        self.token_bytes = _token_byte_lengths(vocabulary) if vocabulary else None
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.closing_marks = "".join(
            set(_CLOSING_MARKS).difference(*added_tokens)
        ).encode()
        self.can_skip_splitter = bool(vocabulary) and self._can_skip_splitter(
            vocabulary, added_tokens
        )
        if self.can_skip_splitter:
            self.pair_is_token, self.triple_in_token = _byte_ngram_tables(vocabulary)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's start offset followed by the total count."""
        if self.token_bytes is None:
            ids = [self._ids([text or ""]) for text in texts.to_pylist()]
            return np.concatenate(ids), sizes_to_offsets(list(map(len, ids)))
        utf8_texts = to_utf8_bytes(texts)
        data = b"".join(utf8_texts)
        text_offsets = sizes_to_offsets(list(map(len, utf8_texts)))
        split_mask = _safe_split_mask(np.frombuffer(data, np.uint8))
        split_mask[_punctuation_offsets(data, self.closing_marks)] = True
        return _encode_distinct_segments(
            data, text_offsets, split_mask, self._encode_words
        )

    def _ids(self, segments: list[str]) -> np.ndarray:
        encoding = self.tokenizer.encode_batch_fast(
            [segments], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding[0].ids, "<u4")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word."""
        if not self.can_skip_splitter:
            return self._split_and_merge(words)
        is_alphabetic = pc.match_substring_regex(
            words.cast(pa.large_string()), f"^ ?[{_LETTERS}]+$"
        )
        is_mixed = pc.invert(is_alphabetic)
        ids = [
            self._merge_by_parts(words.filter(is_alphabetic)),
            self._split_and_merge(words.filter(is_mixed)),
        ]
        return pa.concat_arrays(ids).take(pc.sort_indices(pc.sort_indices(is_mixed)))

    def _merge_by_parts(self, words: pa.Array) -> pa.Array:
        """Encode words that need no pre-tokenisation, splitting at boundaries no token spans to improve deduplication."""
        data, offsets = _get_data_and_offsets(words)
        pairs = data[:-1].astype(np.int32) << 8 | data[1:]
        in_token = self.triple_in_token[pairs[:-1] << 8 | data[2:]]
        split_mask = np.ones(len(data) + 1, bool)
        split_mask[1:-1] = ~self.pair_is_token[pairs]
        split_mask[1:-2] &= ~in_token
        split_mask[2:-1] &= ~in_token
        ids, id_offsets = _encode_distinct_segments(
            data, offsets, split_mask, self._merge
        )
        return _to_binary_array(ids, id_offsets * ID_BYTES)

    def _merge(self, segments: pa.Array) -> pa.Array:
        """Encode segments with the BPE model, batching several per string, each terminated by `_SEPARATOR`."""
        data, offsets = _get_data_and_offsets(segments)
        symbols, _ = codecs.charmap_decode(
            np.insert(data, offsets[1:], _SEPARATOR), "strict", _BYTE_SYMBOLS
        )
        starts = (offsets[:-1] + np.arange(len(segments)))[::_PARTS_PER_STRING]
        strings = (
            symbols[start:end]
            for start, end in pairwise([*starts.tolist(), len(symbols)])
        )
        tokens = chain.from_iterable(map(self.tokenizer.model.tokenize, strings))
        ids = np.fromiter(map(attrgetter("id"), tokens), "<u4")
        ends = np.flatnonzero(
            ids == self.tokenizer.token_to_id(_BYTE_SYMBOLS[_SEPARATOR])
        )
        return _to_binary_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends))) * ID_BYTES
        )

    def _split_and_merge(self, words: pa.Array) -> pa.Array:
        """Encode arbitrary words with the full tokenizer, concatenating those that meet at a safe split point.

        Tokens cover the input byte for byte, so their lengths determine where each word's ids end.
        """
        data, offsets = _get_data_and_offsets(words)
        concat_mask = _safe_split_mask(data)[offsets]
        concat_mask[::_WORDS_PER_STRING] = False
        strings = _to_binary_array(data, offsets[~concat_mask]).cast(pa.large_string())
        id_batches = [
            self._ids(strings[block].to_pylist())
            for block in iter_text_blocks(strings, _BYTES_PER_CALL)
        ]
        ids = np.concatenate([np.empty(0, "<u4"), *id_batches])
        return _to_binary_array(
            ids,
            np.searchsorted(sizes_to_offsets(self.token_bytes[ids]), offsets)
            * ID_BYTES,
        )

    def _splits_at_spaces(self) -> bool:
        tokenizer = self.tokenizer
        pre_tokenizer = (
            json.loads(tokenizer.pre_tokenizer.__getstate__())
            if tokenizer.pre_tokenizer
            else {}
        )
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        return (
            (
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex"),
                pre_tokenizer.get("add_prefix_space"),
            )
            == ("ByteLevel", True, False)
            and tokenizer.normalizer is None
            and type(tokenizer.model).__name__ == "BPE"
            and not any(
                getattr(tokenizer.model, option) for option in unsupported_options
            )
            and None
            not in map(tokenizer.token_to_id, tokenizer.pre_tokenizer.alphabet())
            and all(
                map(
                    _is_context_independent,
                    tokenizer.get_added_tokens_decoder().values(),
                )
            )
        )

    def _can_skip_splitter(
        self, vocabulary: dict[str, int], added_tokens: list[str]
    ) -> bool:
        """Return whether BPE merges alone determine an alphabetic word's ids, and no merge includes the separator."""
        separator = _BYTE_SYMBOLS[_SEPARATOR]
        return (
            not self.tokenizer.model.ignore_merges
            and not any(map(str.isalpha, added_tokens))
            and [token for token in vocabulary if separator in token] == [separator]
        )


def _encode_distinct_segments(
    data,
    offsets: np.ndarray,
    split_mask: np.ndarray,
    encode: Callable[[pa.Array], pa.Array],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids and id offsets of the strings at `offsets`, encoding each distinct segment once."""
    split_mask[offsets] = True
    split_offsets = np.flatnonzero(split_mask)
    segments = _to_binary_array(data, split_offsets).dictionary_encode()
    ids, id_offsets = _get_data_and_offsets(
        encode(segments.dictionary).take(segments.indices)
    )
    return (
        ids.view("<u4"),
        id_offsets[np.searchsorted(split_offsets, offsets)] // ID_BYTES,
    )


def _byte_ngram_tables(vocabulary: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables, indexed by big-endian value, of byte pairs that are tokens and triples that occur in one."""
    separator = _BYTE_SYMBOLS[_SEPARATOR]
    tokens = separator.join(["", *vocabulary, ""])
    data, _ = codecs.charmap_encode(
        tokens, "replace", codecs.charmap_build(_BYTE_SYMBOLS)
    )
    data = np.frombuffer(data, np.uint8).astype(np.int32)
    pairs = data[:-1] << 8 | data[1:]
    separator_offsets = np.flatnonzero(data == _SEPARATOR)
    pair_is_token = np.zeros(1 << 16, bool)
    triple_in_token = np.zeros(1 << 24, bool)
    pair_is_token[
        pairs[separator_offsets[:-1][np.diff(separator_offsets) == 3] + 1]
    ] = True
    triple_in_token[pairs[:-1] << 8 | data[2:]] = True
    return pair_is_token, triple_in_token


def _token_byte_lengths(vocabulary: dict[str, int]) -> np.ndarray:
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    return sizes


def _is_context_independent(added_token) -> bool:
    """Return whether an added token matches within a single word, regardless of the surrounding text."""
    depends_on_context = (
        added_token.lstrip or added_token.rstrip or added_token.single_word
    )
    return (
        added_token.content.isascii()
        and " " not in added_token.content
        and not depends_on_context
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Flag the byte offsets where a space follows a visible ASCII character or one in U+00C0 to U+07FF."""
    split_mask = np.zeros(len(data) + 1, bool)
    after_visible = (data[1:-1] - np.uint8(0x21) < 0x5E) | (
        data[:-2] - np.uint8(0xC3) < 0x1D
    )
    split_mask[2 : len(data)] = (data[2:] == 0x20) & after_visible
    return split_mask


def _punctuation_offsets(data: bytes, marks: bytes) -> np.ndarray:
    """Return the offsets where one of `marks` follows an ASCII letter or a letter in U+00C0 to U+027F."""
    is_mark = np.frombuffer(
        data.translate(bytes(byte in marks for byte in range(256))), bool
    )
    offsets = np.flatnonzero(is_mark[2:]) + 2
    byte_values = np.frombuffer(data, np.uint8)
    lead_byte = byte_values[offsets - 2]
    last_byte = byte_values[offsets - 1]
    is_times_or_division = (lead_byte == 0xC3) & (last_byte | 0x20 == 0xB7)
    is_accented = (lead_byte - np.uint8(0xC3) < 7) & ~is_times_or_division
    return offsets[((last_byte | 0x20) - np.uint8(ord("a")) < 26) | is_accented]
