import heapq
import random
import tracemalloc
from os.path import commonprefix

import numpy as np
import pytest

from tallyloom.llm.repeats.external import PriorityQueue, Spool, Tape
from tallyloom.llm.repeats.induced_sort import suffix_array
from tests.llm.corpus import generate_text


def generate_edge_case_strings():
    rng, fibonacci = random.Random(1), [b"a", b"ab"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    yield from (
        b"",
        b"\xff" * 300,
        b"\0" * 127,
        fibonacci[-1],
        bytes(range(256))[::-1] * 2,
    )
    for size in (1, 2, 7, 8, 128, 900):
        for alphabet in (b"\0\xff", b"abc", bytes(range(256))):
            text = bytes(rng.choices(alphabet, k=size))
            yield from (
                text,
                text[:23] * 11,
                bytes(sorted(text)) + bytes(sorted(text))[::-1],
            )


@pytest.mark.parametrize(
    "memory_bytes, depth", [(1 << 14, 50), (1 << 22, 3), (1 << 22, 300)]
)
def test_suffix_array_and_lcp_match_naive_sort(tmp_path, memory_bytes, depth):
    for text in generate_edge_case_strings():
        with Spool(tmp_path.as_uri(), memory_bytes) as spool:
            pages = suffix_array(Tape(spool, [np.frombuffer(text, np.uint8)]), depth)
            actual = [
                pair for page in pages for pair in page[["position", "common"]].tolist()
            ]
        order = sorted(range(len(text)), key=lambda i: text[i:], reverse=True)
        prefixes = [b"", *(text[i : i + depth] for i in order)]
        assert actual == list(
            zip(order, map(len, map(commonprefix, zip(prefixes, prefixes[1:]))))
        )
    assert not list(tmp_path.iterdir())


def test_peak_memory_stays_bounded_when_sort_data_exceeds_budget(tmp_path):
    budget, peaks = 1 << 20, []
    for num_words in (6000, 24_000):
        text = np.frombuffer(
            generate_text(random.Random(2), num_words).encode() * 2, np.uint8
        )
        with Spool(tmp_path.as_uri(), budget) as spool:
            tracemalloc.start()
            assert sum(map(len, suffix_array(Tape(spool, [text]), 50))) == len(text)
            peaks.append(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()
    assert spool.spilled_bytes > 40 * budget
    assert peaks[1] < min(1.5 * peaks[0], 4 * budget)


def test_priority_queue_is_stable_across_spills(tmp_path):
    rng = np.random.default_rng(3)
    record_dtype = np.dtype([("key", "i4"), ("serial", "i4")])
    with Spool(tmp_path.as_uri(), 1 << 12) as spool:
        queue, heap, min_key = PriorityQueue(spool, -50, 10**6), [], -50
        for step in range(400):
            records = np.empty(40 if step < 100 else 0, record_dtype)
            records["key"] = min_key + rng.choice([0, 1, 9, 700], len(records))
            records["serial"] = 40 * step + np.arange(len(records))
            for entry in records.tolist():
                heapq.heappush(heap, entry)
            queue.push(records)
            for entry in queue.pop(min(len(queue.peek()), 5)).tolist():
                assert entry == heapq.heappop(heap)
                min_key = entry[0]
        assert spool.spilled_bytes and list(tmp_path.iterdir())
    assert not list(tmp_path.iterdir())
