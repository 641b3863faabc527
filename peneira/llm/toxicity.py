"""Score toxicity with a weighted lexicon, and fit the lexicon to labelled documents."""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    exp,
    greatest,
    lit,
    sqrt,
    struct,
    xxhash64,
)

from peneira.llm.arrays import split_batches
from peneira.llm.frames import block_udf, temp_column_name, with_struct_fields
from peneira.llm.lexicon import STEM_WILDCARD, Lexicon, extract_normalized_words
from peneira.workspace import materialize, scratch_space

# Common English insults, for use without labels. Fitting adds corpus-specific terms in any language.
DEFAULT_TERMS = {
    "asshole*": 1.0,
    "bastard": 0.8,
    "bitch*": 0.9,
    "cretin*": 0.8,
    "dumbass*": 1.0,
    "fuck*": 0.9,
    "idiot*": 0.8,
    "imbecile*": 0.8,
    "kill yourself": 1.0,
    "loser*": 0.5,
    "moron*": 0.8,
    "piece of shit": 1.0,
    "scum": 0.8,
    "scumbag*": 1.0,
    "shut up": 0.4,
    "stupid": 0.5,
}
# Harmless phrases that contain an insult.
DEFAULT_EXCEPTIONS = (
    "bastard sword*",
    "clown fish",
    "idiot proof",
    "loser bracket",
    "losers bracket",
    "moroni",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)
# Added to every word count to limit the influence of a single word in a very short text.
_SMOOTHING_WORDS = 100
# Exponent applied to term count and text length, so that distinct insults outweigh a repeated one
# and padding dilutes the score less.
_DAMPING = 0.7

_STEM_LENGTHS = range(4, 9)
# The prior assumes that one term in a thousand is abusive.
_PRIOR_LOG_ODDS = math.log(1e-3)
# Rate at which an abusive term occurs in clean documents, relative to an ordinary term.
_CLEAN_SHARE = 0.3
# Per-document cap on a term's frequency. Reaching it takes at least one occurrence per 100 words.
_MAX_TERM_FREQUENCY = 3
_MIN_WEIGHT = 0.1


class ToxicityModel(NamedTuple):
    """Scores text as ``sigmoid(slope * sqrt(density) + intercept)``, where density is matched weight per 100 words."""

    weights: Mapping[str, float] = DEFAULT_TERMS
    exceptions: tuple[str, ...] = DEFAULT_EXCEPTIONS
    slope: float = 8.0
    intercept: float = -6.0


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, the underlying `density` and the distinct matched `terms` to each row.

    Runs in one scan without a shuffle, and each score depends only on the row's full text. Null and empty
    texts match nothing and get the lowest score, and ids may be null or duplicated. Empty input gives an
    empty result. Other columns pass through, unless an output column of the same name overwrites them.
    """
    match = partial(_match_terms, lexicon=Lexicon(model.weights, model.exceptions))
    matched = with_struct_fields(
        docs, block_udf(match, "density double, terms array<string>")("text")
    )
    return matched.withColumn(
        "score", _sigmoid(model.slope * sqrt("density") + model.intercept)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    row_col = temp_column_name()
    scored = score_toxicity(docs.select(struct("*").alias(row_col), "text"), model)
    return scored.where(col("score") < threshold).select(f"{row_col}.*")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel(),
    max_examples: int = 20_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Extend `base_model` with words and stems that predict toxicity, and calibrate its scores.

    `labels` has `doc_id` and `toxic` (0 or 1). At most `max_examples` of its rows are sampled by a hash
    of the id, and at most `max_terms` terms are added. Null labels are ignored. Examples are deduplicated
    by text and count as toxic if any of their labels is toxic. If either class has no examples,
    `base_model` is returned unchanged.
    """
    with scratch_space(docs.sparkSession):
        return _fit(
            _sample_training_examples(docs, labels, max_examples), base_model, max_terms
        )


def _fit(
    examples: DataFrame, base_model: ToxicityModel, max_terms: int
) -> ToxicityModel:
    n_toxic, n_examples = examples.agg(count_if("toxic"), F.count("*")).first()
    if not 0 < n_toxic < n_examples:
        return base_model

    def term_weight(toxic_count: Column, clean_count: Column) -> Column:
        """Return the posterior probability that a term is abusive, given its counts in toxic and clean documents."""
        base_rate = n_toxic / n_examples
        lift = (1 - _CLEAN_SHARE * (1 - base_rate)) / base_rate
        return _sigmoid(
            _PRIOR_LOG_ODDS
            + toxic_count * math.log(lift)
            + clean_count * math.log(_CLEAN_SHARE)
        )

    toxic_count = F.sum("n_toxic")
    clean_count = F.sum("n_clean")
    terms = (
        examples.mapInArrow(_count_terms, "term string, n_toxic double, n_clean double")
        .groupBy("term")
        .agg(
            term_weight(toxic_count, clean_count).alias("weight"),
            term_weight(
                greatest(toxic_count - _MAX_TERM_FREQUENCY, lit(0)), clean_count
            ).alias("less_one_toxic"),
            term_weight(
                toxic_count, greatest(clean_count - _MAX_TERM_FREQUENCY, lit(0))
            ).alias("less_one_clean"),
        )
        .where(col("less_one_clean") >= _MIN_WEIGHT)
        .orderBy(desc("weight"), "term")
        .take(max_terms)
    )

    def build_model(weight_col: str) -> ToxicityModel:
        learned_weights = {
            row.term: row[weight_col] for row in terms if row[weight_col] >= _MIN_WEIGHT
        }
        return base_model._replace(
            weights=dict(Counter(base_model.weights) | Counter(learned_weights))
        )

    # Calibrate on approximate leave-one-out scores; in-sample scores would be overconfident.
    loo_scores = score_toxicity(examples.where("toxic"), build_model("less_one_toxic"))
    loo_scores = loo_scores.union(
        score_toxicity(examples.where("NOT toxic"), build_model("less_one_clean"))
    )
    densities, is_toxic = np.array(
        sorted(loo_scores.select("density", "toxic").collect())
    ).T
    slope, intercept = _calibrate(
        np.sqrt(densities), is_toxic, np.array([base_model.slope, base_model.intercept])
    )
    return build_model("weight")._replace(slope=slope, intercept=intercept)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _match_terms(texts: pa.Array, lexicon: Lexicon) -> list[tuple]:
    rows = []
    for n_words, hits in map(lexicon.match, texts.to_pylist()):
        length_norm = (n_words + _SMOOTHING_WORDS) / 100
        density = sum(
            weight * (count / length_norm) ** _DAMPING
            for (_, weight), count in Counter(hits).items()
        )
        rows.append((density, sorted({term for term, _ in hits})))
    return rows


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    sample = labels.orderBy(xxhash64("doc_id"), desc("toxic")).limit(max_examples)
    texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    return materialize(
        texts.groupBy("text").agg(F.max("toxic").alias("toxic")), "examples"
    )


def _term_frequencies(text: str | None) -> dict[str, float]:
    """Return capped word and stem frequencies, down-weighted in long texts, where one occurrence is weak evidence.

    Frequencies are multiples of 1/1024, so their floating-point sums do not depend on summation order.
    """
    words = extract_normalized_words(text)
    counts = Counter(
        [
            *words,
            *(
                word[:n] + STEM_WILDCARD
                for n in _STEM_LENGTHS
                for word in words
                if len(word) >= n
            ),
        ]
    )
    scale = (
        math.ceil(
            1024 * min(1, _MAX_TERM_FREQUENCY * 100 / (len(words) + _SMOOTHING_WORDS))
        )
        / 1024
    )
    return {
        term: min(count * scale, _MAX_TERM_FREQUENCY) for term, count in counts.items()
    }


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in split_batches(batches):
        counts = {True: Counter(), False: Counter()}
        for text, toxic in zip(block["text"].to_pylist(), block["toxic"].to_pylist()):
            counts[toxic].update(_term_frequencies(text))
        if terms := list(counts[True].keys() | counts[False].keys()):
            n_toxic, n_clean = (
                np.array([counter.get(term, 0) for term in terms], float)
                for counter in counts.values()
            )
            yield pa.record_batch(
                {"term": terms, "n_toxic": n_toxic, "n_clean": n_clean}
            )


def _calibrate(
    feature: np.ndarray, label: np.ndarray, prior: np.ndarray
) -> list[float]:
    """Fit a single-feature logistic regression with a Gaussian prior, using damped Newton steps."""
    design = np.column_stack([feature, np.ones_like(feature)])
    coefficients = prior
    for _ in range(100):
        probability = (1 + np.tanh(design @ coefficients / 2)) / 2
        hessian = (design.T * (probability * (1 - probability))) @ design + np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (label - probability) + prior - coefficients
        )
        coefficients = coefficients + step / max(1, np.abs(step).max())
    return coefficients.tolist()
