"""License detection with a positional inverted index of rare words, using only native Spark expressions.

The first pass computes the document frequency of every template word. The index maps each template's
highest-IDF words to their positions in that template. The second pass looks up each document's rare words
in the index. Every posting votes for the position where its template would start, and candidates with
enough votes are verified against the template's required phrases. No text is shuffled.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    explode,
    expr,
    flatten,
    forall,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from peneira.llm.frames import temp_column_name, with_struct_fields
from peneira.llm.license_templates import TEMPLATES, LicenseTemplate
from peneira.llm.words import NORMALISED_WORD_PATTERN

POSTINGS_PER_TEMPLATE = 10
MIN_VOTES = 3
# Maximum number of words an edited passage may extend beyond either end of the candidate span.
_SLACK_WORDS = 8
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Detect licenses, adding `n_words`, `matches`, their distinct sorted `labels` and the best `score` to each row.

    Words are runs of letters and digits, with A-Z lowercased. Each match has a `template` index, a
    `label`, a zero-based word offset (`start`) and a `score`: the fraction of the template's IDF weight
    that is present, which must be at least `min_coverage`. Every verbatim occurrence of a template
    is found.

    Null and empty texts have no words, no matches and score 0. Long texts are not truncated. Every row
    is scanned regardless of its id, and matches are ordered by template and start. Empty input produces
    an empty result. Other columns are preserved unless an output column has the same name.
    """
    idf = _compute_idf(
        docs,
        sorted({word for template in templates for word in _tokenize(template.text)}),
    )
    words_col = temp_column_name()
    votes_col = temp_column_name()
    result_df = with_struct_fields(
        docs, struct(_tokenize_text_column().alias(words_col))
    )
    result_df = with_struct_fields(
        result_df,
        struct(
            _collect_votes(col(words_col), _build_inverted_index(templates, idf)).alias(
                votes_col
            )
        ),
    )

    template_structs = array(
        *(_build_template_struct(template, idf) for template in templates)
    )
    scored_candidates = transform(
        _select_candidates(col(votes_col)),
        lambda candidate: _verify_candidate(
            col(words_col), candidate, template_structs[candidate["template"]]
        ),
    )
    matches = F.filter(scored_candidates, lambda match: match["score"] >= min_coverage)
    result_df = with_struct_fields(
        result_df,
        struct(size(words_col).cast("long").alias("n_words"), matches.alias("matches")),
    )
    labels = array_sort(array_distinct("matches.label"))
    score = coalesce(array_max("matches.score"), lit(0.0))
    return result_df.drop(words_col, votes_col).withColumns(
        {"labels": labels, "score": score}
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(NORMALISED_WORD_PATTERN, text.translate(_LOWER_CASE))


def _tokenize_text_column() -> Column:
    text = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(text, lit(NORMALISED_WORD_PATTERN), 0)


def _compute_idf(docs: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Compute each vocabulary word's IDF. An empty-string sentinel per document provides the document count."""
    doc_terms = array_append(
        array_distinct(
            F.filter(_tokenize_text_column(), lambda word: word.isin(vocabulary))
        ),
        "",
    )
    doc_freqs = defaultdict(
        int,
        docs.select(explode(doc_terms).alias("word")).groupBy("word").count().collect(),
    )
    return {
        word: 1 + math.log((1 + doc_freqs[""]) / (1 + doc_freqs[word]))
        for word in vocabulary
    }


def _build_inverted_index(
    templates: Sequence[LicenseTemplate], idf: dict[str, float]
) -> dict[str, list[tuple[int, int, int]]]:
    """Map each rare word to its postings: (template index, position in the template, required votes)."""
    postings = defaultdict(list)
    for template_index, template in enumerate(templates):
        ranked_words = sorted(
            enumerate(_tokenize(template.text)), key=lambda posting: -idf[posting[1]]
        )
        rarest_words = ranked_words[
            : POSTINGS_PER_TEMPLATE if template.key_phrases else MIN_VOTES
        ]
        for position, word in rarest_words:
            postings[word].append(
                (template_index, position, min(MIN_VOTES, len(rarest_words)))
            )
    return postings


def _collect_votes(
    words: Column, postings: dict[str, list[tuple[int, int, int]]]
) -> Column:
    """Return a sorted array of votes for a `template` and `start`, one per posting of each indexed word in `words`."""

    def posting_to_sql(template_index: int, position: int, required_votes: int) -> str:
        return f"named_struct('template', {template_index}, 'position', {position}, 'needed', {required_votes})"

    posting_arrays = (
        f"array({', '.join(posting_to_sql(*posting) for posting in word_postings)})"
        for word_postings in postings.values()
    )
    inverted_index = map_from_arrays(
        lit(list(postings)), expr(f"array({', '.join(posting_arrays)})")
    )

    def build_word_votes(position: Column) -> Column:
        def build_vote(posting: Column) -> Column:
            start = (position - posting["position"]).alias("start")
            return struct(
                posting["template"].alias("template"),
                start,
                posting["needed"].alias("needed"),
            )

        return transform(inverted_index[words[position]], build_vote)

    matched_positions = array_compact(
        transform(
            words, lambda word, position: when(word.isin(list(postings)), position)
        )
    )
    return sort_array(flatten(transform(matched_positions, build_word_votes)))


def _select_candidates(votes: Column) -> Column:
    """Return the first vote from each run of identical votes that meets its template's vote threshold."""

    def starts_qualifying_run(vote: Column, index: Column) -> Column:
        return ~vote.eqNullSafe(get(votes, index - 1)) & vote.eqNullSafe(
            get(votes, index + vote["needed"] - 1)
        )

    return F.filter(votes, starts_qualifying_run)


def _build_template_struct(template: LicenseTemplate, idf: dict[str, float]) -> Column:
    words = _tokenize(template.text)
    phrases = [
        f" {' '.join(_tokenize(phrase))} "
        for phrase in template.key_phrases or [template.text]
    ]
    fields = {
        "label": template.label,
        "words": words,
        "weights": [idf[word] for word in words],
        "phrases": phrases,
        "slack": _SLACK_WORDS if template.key_phrases else 0,
    }
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def _verify_candidate(words: Column, candidate: Column, template: Column) -> Column:
    """Build the scored match struct for a candidate. The score is 0 if a required phrase is missing."""

    def sum_weights(weights: Column) -> Column:
        return aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)

    def score_passage(passage: Column) -> Column:
        passage_text = concat(lit(" "), array_join(passage, " "), lit(" "))
        matched_weights = zip_with(
            template["words"],
            template["weights"],
            lambda word, idf: idf * array_contains(passage, word).cast("int"),
        )
        has_required_phrases = forall(
            template["phrases"], lambda phrase: passage_text.contains(phrase)
        )
        return when(
            has_required_phrases,
            sum_weights(matched_weights) / sum_weights(template["weights"]),
        ).otherwise(0.0)

    start = greatest(candidate["start"] - template["slack"], lit(0))
    end = candidate["start"] + size(template["words"]) + template["slack"]
    passage = transform(
        sequence(start, least(end, size(words)) - 1), lambda position: words[position]
    )
    return struct(
        candidate["template"].alias("template"),
        template["label"].alias("label"),
        greatest(candidate["start"], lit(0)).cast("long").alias("start"),
        transform(array(passage), score_passage)[0].alias("score"),
    )
