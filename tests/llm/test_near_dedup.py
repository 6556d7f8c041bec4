import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from tallyloom.llm import queries
from tallyloom.llm.near_dedup import minhash
from tallyloom.llm.near_dedup.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tallyloom.llm.near_dedup.rare_shingles import candidate_groups
from tallyloom.llm.near_dedup.stars import find_component_roots
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    collect_row_counts,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_near_dedup(rows):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text, *_ in rows]
    roots = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (a, first), (b, second) in combinations(shingle_sets, 2):
        if (
            first
            and None not in (a, b)
            and 4 * len(first & second) >= 3 * len(first | second)
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return Counter(
        (n, len(shingle_set), roots[n], n == roots[n])
        for n, shingle_set in shingle_sets
    )


def test_groups_match_brute_force_on_edge_case_rows(spark, odd, odd_dir):
    assert collect_row_counts(
        queries.near_copy_groups(spark, odd_dir)
    ) == brute_force_near_dedup(odd)


def test_splitting_large_groups_into_blocks_preserves_matches(spark):
    rng = random.Random(8)
    base, texts = generate_text(rng, 120), []
    for parent in [
        base,
        base,
        replace_random_words(rng, base, 5),
        replace_random_words(rng, base, 5),
    ]:
        texts += [
            replace_random_words(rng, parent, rng.randint(0, 4)) for _ in range(30)
        ]
    for num_words in (34, 33):
        # Sharing 30 of 40 shingles is exactly at the Jaccard threshold; 29 of 40 is below it.
        full_text = generate_text(rng, 44, "wr")
        texts += [full_text, " ".join(full_text.split()[:num_words])]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    actual = find_near_duplicates(
        documents(spark, rows), MinHashConfig(block_rows=16)
    ).drop("row_key")
    expected = brute_force_near_dedup(rows)
    assert 10 < sum(row[-1] for row in expected) < 100
    assert collect_row_counts(actual) == expected


# Few page-specific words produce one oversized cluster; many produce oversized LSH band buckets.
@pytest.mark.parametrize("pages, own", [(250, 20), (700, 70)])
def test_templated_pages_are_compared_only_with_near_duplicates(
    spark, monkeypatch, pages, own
):
    rng, group_sizes = random.Random(3), []
    template = generate_text(rng, 100)
    texts = [
        f"{template} {generate_text(rng, own + rng.randrange(7), 'wr')}"
        for _ in range(pages)
    ]
    rows = list(enumerate(texts + [f"{text} more" for text in texts[:10]]))

    def spy_candidate_groups(*args):
        groups = candidate_groups(*args)
        group_sizes.append(Counter(group for group, _ in groups.collect()))
        return groups

    monkeypatch.setattr(minhash, "candidate_groups", spy_candidate_groups)
    actual = find_near_duplicates(
        documents(spark, rows), MinHashConfig(block_rows=16)
    ).drop("row_key")
    assert collect_row_counts(actual) == brute_force_near_dedup(rows)
    assert [set(sizes.values()) for sizes in group_sizes] == [{2}]


@pytest.mark.parametrize("threshold", [0.5, 0.75, 1.0])
def test_every_similar_pair_shares_a_candidate_group(spark, threshold):
    rng = random.Random(4)
    shingle_sets = [
        {int(rng.paretovariate(0.7)) for _ in range(rng.randint(0, 14))}
        for _ in range(400)
    ]
    table = pa.table(
        {"id": range(len(shingle_sets)), "shingles": [sorted(s) for s in shingle_sets]}
    )
    groups = defaultdict(set)
    for group, member in candidate_groups(
        spark.createDataFrame(table), threshold
    ).collect():
        groups[member].add(group)
    pairs = combinations(enumerate(shingle_sets), 2)
    similar = [
        (a, b) for (a, x), (b, y) in pairs if x and len(x & y) >= threshold * len(x | y)
    ]
    assert len(similar) > 100 and all(groups[a] & groups[b] for a, b in similar)


def test_deduplication_keeps_one_complete_row_per_group(odd, odd_docs):
    actual = collect_row_counts(drop_near_duplicates(odd_docs))
    root_ids = {row[0] for row in brute_force_near_dedup(odd) if row[-1]}
    assert actual == {
        row: 1 for row in collect_row_counts(odd_docs) if row[0] in root_ids
    }


def test_finds_component_roots_in_chain_and_star_graphs(spark):
    chain = random.Random(9).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (900, 900),
    ]
    actual = find_component_roots(
        spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 300), 500], 100
    )
    assert collect_row_counts(actual) == Counter(expected.items())


def test_empty_input_returns_no_groups(no_docs):
    assert find_near_duplicates(no_docs).count() == 0
