"""End-to-end tests for the corpus pipeline. All texts, including the toxic examples, are synthetic."""

import corpus_pipeline
from peneira.workspace import materialize
from tests.comparison import assert_same_rows, collect_rows
from tests.frames import create_df
from tests.llm import brute_force
from tests.llm.corpus import TextGenerator, with_conflicting_columns


def write_data_folder(spark, data_dir, rows, benchmark_items):
    rows_with_length = [
        (doc_id, text, None if text is None else len(text)) for doc_id, text in rows
    ]
    tables = {
        "documents": with_conflicting_columns(
            create_df(spark, "doc_id long, text string, n_chars long", rows_with_length)
        ),
        "labels": create_df(spark, "doc_id long, toxic int", []),
        "benchmark": create_df(spark, "item_id long, text string", benchmark_items),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    generator = TextGenerator(15)
    clean_texts = {n: generator.text(300) for n in range(12)}
    question = generator.text(40)
    edge_case_rows = [
        (30, None),
        (31, ""),
        (32, generator.text(50_000)),
        *[(33, generator.text(20))] * 2,
        (None, generator.text(20)),
    ]
    rows = [
        (doc_id, f"{text}\nSubscribe now") for doc_id, text in clean_texts.items()
    ] + edge_case_rows
    rows += [
        (20, "you stupid 1diot"),
        (21, clean_texts[0]),
        (22, generator.edited(clean_texts[1], 1)),
        (23, f"Look: {question}"),
    ]
    docs_df = source_df = write_data_folder(spark, tmp_path, rows, [(1, question)])

    remaining_ids = [doc_id for doc_id, _ in rows]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[20], [], [21, 22, 31, 33], [23]]
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert docs_df.dtypes == source_df.dtypes
        assert_same_rows(
            docs_df.select("doc_id"), [(doc_id,) for doc_id in remaining_ids]
        )

    expected_rows = [
        *clean_texts.items(),
        *(row for row in set(edge_case_rows) if row[0] != 31),
    ]
    assert_same_rows(
        docs_df,
        collect_rows(
            write_data_folder(spark, tmp_path / "expected", expected_rows, [])
        ),
    )
    packed_df = corpus_pipeline.pack(spark, docs_df, str(tmp_path))
    chunks_df = packed_df.select("doc_id", "start", "length", "doc_tokens", "token_ids")
    assert_same_rows(chunks_df, brute_force.tokenize_into_chunks(expected_rows))
    assert brute_force.compute_sequence_lengths(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    )


def test_handles_empty_corpus(spark, tmp_path):
    write_data_folder(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
