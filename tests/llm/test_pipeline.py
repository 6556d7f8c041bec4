import random
import sys

import pyarrow.parquet as pq

import corpus_pipeline
from tallyloom.sources.scratch import scratch_table
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    replace_random_words,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
)


def test_each_stage_drops_exactly_the_expected_rows(spark):
    rng = random.Random(1)
    langs = rng.choices(list(SYLLABLES), k=240)
    sources = ["hot"] * 160 + ["a", "b", "c", "d", None] * 16
    clean = [
        (n, generate_text(rng, 90, lang), lang, sources[n])
        for n, lang in enumerate(langs)
    ]
    expected_dropped = {
        "language_id": [
            (300, None, "ka", "a"),
            (301, "12 34", "ka", "a"),
            (302, "", None, None),
        ],
        "exact_dedup": [(310, clean[0][1].replace(" ", "", 1), None, "a"), clean[1]],
        "near_dedup": [(320, replace_random_words(rng, clean[2][1], 1), langs[2], "b")],
    }
    input_rows = clean + [row for rows in expected_dropped.values() for row in rows]
    docs = scratch_table(with_conflicting_columns(documents(spark, input_rows)))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, scratch_table(stage(spark, docs, "unused"))
        assert docs.dtypes == before.dtypes and collect_row_counts(
            docs
        ) <= collect_row_counts(before)
        dropped = [
            row[:4]
            for row in (
                collect_row_counts(before) - collect_row_counts(docs)
            ).elements()
        ]
        if name == "mixing":
            assert [row[3] for row in dropped] == ["hot"] * 72
        else:
            assert sorted(dropped) == sorted(expected_dropped[name])
    packed = corpus_pipeline.pack_sequences(spark, docs, "unused")
    assert collect_row_counts(packed, "doc_id") == collect_row_counts(docs, "doc_id")


def test_pipeline_packs_edge_case_rows_into_sequences(spark, odd, odd_dir):
    chunks = corpus_pipeline.run(spark, odd_dir).collect()
    assert len(odd) / 2 < sum(row.piece == 0 for row in chunks) < len(odd) - 10
    assert all(
        len(row.ids) == 4 * row.length <= 4 * (2048 - row.offset) for row in chunks
    )


def test_output_files_are_sorted_by_sequence_id(
    spark, odd_docs, configure, monkeypatch, tmp_path
):
    chunks = scratch_table(corpus_pipeline.pack_sequences(spark, odd_docs, "unused"))
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    monkeypatch.setattr(corpus_pipeline, "open_session", lambda name: spark)
    monkeypatch.setattr(corpus_pipeline, "run", lambda spark, warehouse: chunks)
    monkeypatch.setattr(
        sys, "argv", ["corpus_pipeline.py", "unused", f"{tmp_path}/out"]
    )
    corpus_pipeline.main()
    files = sorted((tmp_path / "out").glob("part-*"))
    ids = [n for file in files for n in pq.read_table(file)["sequence_id"].to_pylist()]
    assert len(files) > 1 and ids == list(
        range(len(set(collect_row_counts(chunks, "sequence_id"))))
    )


def test_empty_input_returns_no_sequences(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
