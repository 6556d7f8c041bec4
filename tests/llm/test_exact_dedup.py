import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyloom.llm import queries
from tallyloom.llm.exact_dedup import (
    split_content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import (
    documents,
    generate_text,
    run_duckdb_query,
    collect_row_counts,
)


@pytest.mark.parametrize("identifier_bits", [64, 2])
def test_duplicate_groups_match_sql_despite_identifier_collisions(
    odd_docs, identifier_bits
):
    result_df = find_exact_duplicates(odd_docs, identifier_bits=identifier_bits).drop(
        "row_key"
    )
    assert collect_row_counts(result_df) == run_duckdb_query(
        queries.EXACT_COPY_GROUPS_SQL, documents=odd_docs
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, "ab"),
        (3, "a b"),
        (2, "ab\n"),
        (None, " ab"),
        (4, "a b"),
        (5, None),
        (6, "\t"),
    ]
    actual = collect_row_counts(
        find_exact_duplicates(documents(spark, rows)), "doc_id", "keep_id", "group_size"
    )
    assert set(actual) == {(doc_id, 2, 4) for doc_id in (1, 2, 3, None)} | {
        (4, 4, 1),
        (5, 6, 2),
        (6, 6, 2),
    }


def test_deduplication_keeps_one_full_row_per_group(odd_docs):
    deduplicated_df = drop_exact_duplicates(odd_docs)
    groups = run_duckdb_query(queries.EXACT_COPY_GROUPS_SQL, documents=odd_docs)
    assert deduplicated_df.columns == odd_docs.columns and collect_row_counts(
        deduplicated_df
    ) <= collect_row_counts(odd_docs)
    assert collect_row_counts(deduplicated_df, "doc_id") == {
        (row[0],): 1 for row in groups if row[3]
    }


@pytest.mark.parametrize(
    "script", [{}, {code: 0x4E00 + 37 * code for code in range(128)}]
)
def test_insertion_changes_only_nearby_chunks(spark, script):
    rng = random.Random(6)
    text = "".join(
        generate_text(rng, 5, rng.choice(["ka", "wr", "ou"])) for _ in range(4000)
    )
    text = text.translate(script)
    docs_df = documents(spark, [(1, text), (2, "something new" + text)])
    (original_chunks,), (edited_chunks,) = (
        docs_df.sort("doc_id")
        .select(split_content_defined_chunks(F.col("text")))
        .collect()
    )
    assert "".join(original_chunks).encode("latin-1") == text.encode()
    assert (
        len(original_chunks) > 20
        and len(set(edited_chunks) - set(original_chunks)) <= 3
    )


def test_heavily_duplicated_row_is_distributed_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    result_df = find_exact_duplicates(documents(spark, [(7, "again")] * 3000))
    rows = result_df.withColumn("task", F.spark_partition_id()).collect()
    row_counts = Counter((row.keep_id, row.group_size, row.kept) for row in rows)
    assert row_counts == {(7, 3000, True): 1, (7, 3000, False): 2999}
    assert max(Counter(row.task for row in rows).values()) < 600


def test_empty_input_returns_no_rows(no_docs):
    assert (
        drop_exact_duplicates(no_docs).count()
        == find_exact_duplicates(no_docs).count()
        == 0
    )
