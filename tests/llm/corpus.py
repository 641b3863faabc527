"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql.functions import lit

from tests.frames import create_df

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """version finding suspects key salt block digest start length rank row piece slice words score terms
    density labels matches secrets n_words n_hit hit_spans item_ids contaminated n_lines n_dropped n_removed
    class_id toxic vector_id part turns messages""".split() + [
    "odd.name"
]


class TextGenerator(random.Random):
    def words(self, count):
        return [
            f"{self.choice(['w', 'É', 'quite_a_long_word_'])}{self.randrange(10**6)}"
            for _ in range(count)
        ]

    def text(self, count):
        return " ".join(self.words(count))

    def edited(self, text, n_edits):
        words = text.split(" ")
        for position in self.sample(range(len(words)), n_edits):
            words[position] = self.text(1)
        return " ".join(words)


def make_edge_case_rows(first_id=9000):
    """Return rows with null, empty, blank, wordless and very long texts, plus a duplicate row and a null id."""
    generator = TextGenerator(first_id)
    texts = [
        None,
        "",
        " \t\n\r\x0b\x0c",
        "?!",
        "one",
        "\U0001f600\xa0\x00\x1c",
        "x" * 3_000_000,
        generator.text(200_000),
    ]
    rows = list(enumerate([*texts, generator.text(70)], first_id))
    return [*rows, rows[-1], (None, generator.text(70))]


def create_documents_df(spark, rows):
    return create_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
        | {"source": lit(None).cast("string")}
    )
