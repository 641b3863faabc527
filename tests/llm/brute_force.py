"""Pure-Python reference implementations of the operators, over lists of (doc_id, text)."""

import hashlib
import math
import os
import re
import struct
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer


def sha256(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def lowercase_ascii(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalised_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def deduplicate_passages(rows, width=50):
    """Yield (doc_id, n_words, remaining words), removing windows that also occur in a document with a lower id."""
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for window in windows(split_on_whitespace(text), width):
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, text in rows:
        words = split_on_whitespace(text)
        starts = [
            n
            for n, window in enumerate(windows(words, width))
            if doc_id is not None and first_doc_ids[window] < doc_id
        ]
        covered = {
            position for start in starts for position in range(start, start + width)
        }
        yield doc_id, len(words), [
            word for position, word in enumerate(words) if position not in covered
        ]


def deduplicate_lines(rows, min_documents=10, keep_first=False):
    """Yield (doc_id, text, n_lines, n_dropped), removing non-blank lines found in at least `min_documents` documents."""
    occurrences = defaultdict(list)
    for doc_id, text in rows:
        for line_number, line in enumerate(
            lowercase_ascii(text).split("\n") if doc_id is not None else []
        ):
            occurrences[line.strip(" \t\n\v\f\r")].append((doc_id, line_number))
    first_occurrences = {
        key: min(positions)
        for key, positions in occurrences.items()
        if key and len(dict(positions)) >= min_documents
    }

    def should_keep(doc_id, line_number, line):
        first = first_occurrences.get(lowercase_ascii(line).strip(" \t\n\v\f\r"))
        return (
            first is None
            or doc_id is None
            or (keep_first and first == (doc_id, line_number))
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line_number, line in enumerate(lines)
            if should_keep(doc_id, line_number, line)
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def contamination(rows, items):
    """Yield each document's benchmark n-gram overlap as (doc_id, n_words, hit positions, item ids)."""
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = split_normalised_words(text)
        for window in windows(words, min(13, len(words))) if words else []:
            item_ids_by_window[window].add(item_id)
    widths = set(map(len, item_ids_by_window))
    for doc_id, text in rows:
        words = split_normalised_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in widths:
            for start, window in enumerate(windows(words, width)):
                if window in item_ids_by_window:
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_window[window]
        yield doc_id, len(words), hit_positions, sorted(map(str, matched_ids - {None}))


def weighted_jaccard(left, right):
    overlap = sum(
        min(weight, right.get(feature, 0)) for feature, weight in left.items()
    )
    return overlap / (sum(left.values()) + sum(right.values()) - overlap)


def cluster_near_duplicates(rows, threshold=0.8):
    """Return (doc_id, class_id) for each row by comparing all texts that share a shingle."""
    doc_id_by_text = {}
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        doc_id_by_text.setdefault(text, doc_id)
    counts, inverted_index = {}, defaultdict(list)
    for text, doc_id in doc_id_by_text.items():
        words = split_normalised_words(text)
        counts[doc_id] = Counter(windows(words, min(5, len(words))) if words else [])
        for shingle in counts[doc_id]:
            inverted_index[shingle].append(doc_id)
    idf = {
        shingle: 1 + math.log((1 + len(doc_id_by_text)) / (1 + len(ids)))
        for shingle, ids in inverted_index.items()
    }
    tfidf = {
        doc_id: {shingle: n * idf[shingle] for shingle, n in tf.items()}
        for doc_id, tf in counts.items()
    }
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    similarities = {
        pair: max(
            weighted_jaccard(*map(vectors.get, pair)) for vectors in (tfidf, counts)
        )
        for pair in pairs
    }
    roots = find_connected_components(
        pair for pair in pairs if similarities[pair] >= threshold - 1e-9
    )
    nodes = [
        None if doc_id is None else doc_id_by_text[text or ""] for doc_id, text in rows
    ]
    return [(doc_id, roots.get(node, node)) for (doc_id, _), node in zip(rows, nodes)]


def find_connected_components(edges):
    """Map each node in `edges` to the smallest node in its connected component."""
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def top_k(queries, candidates, k=5):
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def find_common_license_names(text):
    """Return (start word index, label) for each occurrence of a common license name."""
    names = {
        ("mit", "license"): "mit",
        ("apache", "license"): "apache",
        ("general", "public", "license"): "gpl",
    }
    words = split_normalised_words(text)
    return [
        (start, names[window])
        for width in (2, 3)
        for start, window in enumerate(windows(words, width))
        if window in names
    ]


def find_secrets_by_pattern(text):
    """Return (kind, start, end) for each pattern match, sorted by start offset."""
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@cache
def tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def tokenize_into_chunks(rows, max_tokens=1024):
    """Yield (doc_id, start, length, doc_tokens, token ids as bytes) for each chunk of up to `max_tokens` tokens."""
    for doc_id, text in rows:
        ids = [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), max_tokens):
            chunk = ids[start : start + max_tokens]
            yield doc_id, start, len(chunk), len(ids), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def compute_sequence_lengths(placements, max_tokens=1024):
    """Return each sequence's token count from (sequence_id, offset, length) rows, asserting no gaps or overflow."""
    lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    assert list(lengths) == list(range(len(lengths)))
    assert all(total <= max_tokens for total in lengths.values())
    return list(lengths.values())
