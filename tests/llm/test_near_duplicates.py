import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpath.llm.components import connected_components
from clickpath.llm.near_duplicates import allocate_thresholds, fingerprint, fingerprint_of, near_duplicate_groups, similar_prints, without_near_duplicates


def grouped(values, max_bits):
    """Smallest reachable value of each value, by comparing all pairs."""
    values = sorted(set(values))
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[i + 1 :]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {v: find(v) for v in values}


def signed(x):
    return x - 2**64 if x >= 2**63 else x


@pytest.mark.parametrize("max_bits", [0, 1, 2])
@pytest.mark.parametrize("crowded", [0, 3, 1000])
def test_links_connect_the_same_groups_as_all_pairs(spark, max_bits, crowded):
    pick = random.Random(max_bits)
    centres = [pick.getrandbits(64) for _ in range(12)]
    values = {signed(c ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64))) for c in centres[:6] for _ in range(25)} | set(map(signed, centres)) | {0, -1}
    links = similar_prints(spark.createDataFrame([(v,) for v in values], "print long"), max_bits, crowded)
    assert all(((r.a ^ r.b) & (2**64 - 1)).bit_count() <= max_bits for r in links.collect())
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert {v: roots.get(v, v) for v in values} == grouped(values, max_bits)


def test_components_of_a_long_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7)]
    random.Random(1).shuffle(pairs)
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(61)} | {100 + i: 100 for i in range(40)}


def test_thresholds_are_the_cheapest_that_add_up():
    assert allocate_thresholds([[0, 1, 10, 50], [0, 5, 6, 70]], 1) == (7, [0, 1])
    assert allocate_thresholds([[0, 1, 10, 11], [0, 500, 600, 700]], 1) == (11, [2, -1])


def test_one_shingle_text_equals_its_hash(spark):
    texts = ["one two  Three", "one two", "", None, " \t"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(fingerprint("t")).collect()]
    hashed = df.select(F.xxhash64(F.lit("one two three")), F.xxhash64(F.lit("one two"))).first()
    assert got == [hashed[0], hashed[1], 0, 0, 0]


def test_majority_of_shingles_decides_each_bit():
    words = [f"w{i}" for i in range(9)]
    single = [np.uint64(fingerprint_of(" ".join(words[i : i + 3]).encode()) & (2**64 - 1)) for i in range(7)]
    expected = sum(1 << b for b in range(64) if 2 * sum(int(h >> np.uint64(b)) & 1 for h in single) > 7)
    assert fingerprint_of(" ".join(words).encode()) == signed(expected)


def test_odd_documents_and_one_of_each_group(spark):
    long = " ".join(f"word{i % 997}" for i in range(30_000))
    rows = [(5, long, "x"), (3, long + " end", "y"), (9, "", "z"), (2, None, None), (2, None, None), (None, "alone here now", "q"), (8, "other text entirely", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    got = sorted((r.doc_id is None, r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect())
    assert got == [(False, 2, 2), (False, 2, 2), (False, 3, 3), (False, 5, 3), (False, 8, 8), (False, 9, 2), (True, None, None)]
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted([docs.collect()[i] for i in (1, 3, 5, 6)], key=str)
    assert near_duplicate_groups(docs.limit(0)).count() == 0
