"""Web archives by exact round trip, and source mixing against its target rates."""

import hashlib
import math
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickpath.llm.mixing import mix_sources, poisson_table
from clickpath.llm.web_archive import capture_history, merge_blocks, merge_runs, read_captures, read_records, url_key, write_archives


def test_pages_survive_the_round_trip(spark, tmp_path):
    long, odd = "<p>é</p>\r\n" * 40_000, "WARC/1.1\r\nContent-Length: 9\r\n\r\n\n\n" * 9
    pages = [
        (7, "http://b.example/x y\n", long), (3, "http://a.example/2", long), (9, "http://www.A.example/1", odd), (4, None, odd),
        (5, "http://a.example/1", "short"), (6, "http://a.example/1", "short"), (1, "http://c.example", None), (2, "http://c.example", ""),
        (8, "http://c.example:80/", "\u0001 " * 60), (None, "http://d.example/", "x" * 200),
    ]
    table = spark.createDataFrame([(*p, "k") for p in pages], "page_id long, url string, html string, digest string")
    write_archives(table, str(tmp_path / "out"), records_per_file=3)
    stored = {}
    for file in (tmp_path / "out").glob("*.gz"):
        for headers, _, payload, _, _ in read_records(file.read_bytes()):
            if headers["warc-type"] == "response":
                stored[headers.get("warc-record-id")] = payload
    rows = capture_history(read_captures(spark, str(tmp_path / "out"))).collect()
    assert len(rows) == len(pages)
    texts = {None if i is None else str(i): (t or "").encode() for i, _, t in pages}
    for r in rows:
        content = texts[r.record_id]
        assert (r.payload_bytes, r.payload_digest) == (len(content), hashlib.sha256(content).hexdigest())
        name = r.refers_to or r.record_id
        assert stored[name and f"<urn:page:{name}>"] == content
    assert {r.record_id: r.refers_to for r in rows if r.record_type == "revisit"} == {"7": "3", "9": "4"}
    keys = [(r.url_key, r.captured, r.record_id or "") for r in rows]
    assert keys == sorted(keys)


def test_empty_table_of_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "out"))
    assert capture_history(read_captures(spark, str(tmp_path / "out"))).count() == 0


def test_url_keys_put_hosts_of_one_domain_together():
    assert url_key("https://www.Shop.Example.org:8080/A?b=1") == "org,example,shop:8080)/a?b=1"
    assert url_key(None) == ")"


@pytest.mark.parametrize("runs", [0, 1, 2, 3, 7, 16])
def test_merge_equals_sort(runs):
    pick = random.Random(runs)
    data = [sorted((pick.randrange(30), r) for _ in range(pick.randrange(40))) for r in range(runs)]
    assert list(merge_runs([iter(d) for d in data], lambda x: x[0])) == sorted((x for d in data for x in d), key=lambda x: x[0])


@pytest.mark.parametrize("at_once", [1, 2, 5, 100])
def test_merging_blocks_as_they_come_equals_sort(at_once):
    pick = random.Random(at_once)
    for runs in (0, 1, 3, 20):
        data = [sorted(pick.randrange(60) for _ in range(pick.randrange(50))) for _ in range(runs)]
        blocks = [run[i : i + 4] for run in data for i in range(0, len(run), 4)]
        blocks.sort(key=lambda block: block[0])
        assert list(merge_blocks(blocks, lambda x: x, at_once)) == sorted(x for run in data for x in run)


def test_history_is_in_order_of_time_within_a_url(spark, tmp_path):
    pick = random.Random(8)
    # Made-up captures: a third of them are of one page, at times that follow no order.
    pages = [(i, f"http://site{0 if i % 3 == 0 else pick.randrange(40)}.example/", "text", f"20{pick.randrange(10, 26)}-01-01T00:00:{pick.randrange(60):02}Z") for i in range(3000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, time string").repartition(5)
    write_archives(table, str(tmp_path / "out"), captured=F.col("time"), records_per_file=170)
    rows = [(r.url_key, r.captured, r.record_id) for r in capture_history(read_captures(spark, str(tmp_path / "out"))).collect()]
    assert rows == sorted((url_key(url), time, str(i)) for i, url, _, time in pages)


def test_poisson_table_equals_the_formula(spark):
    for rate in (0.0, 0.3, 4.0, 16.0):
        got = spark.range(1).select(poisson_table(F.lit(rate))).first()[0]
        sums = [sum(math.exp(-rate) * rate**k / math.factorial(k) for k in range(n + 1)) for n in range(len(got))]
        assert got == pytest.approx(sums, abs=1e-12)
        assert got[-1] == pytest.approx(1)


def test_sources_reach_their_shares(spark, tmp_path):
    """Rates here run from 0.4 to 60; repeat counts must have the mean and spread of a Poisson draw."""
    sizes = {"a": 9000, "b": 3000, "c": 200, None: 2800}
    rows = [(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame([(i, s, f"t{i}", 5, 6) for i, s in rows], "doc_id long, source string, text string, _key int, n int")
    weights = {"a": 3, "b": 1, "c": 11, "absent": 0}
    mixed = mix_sources(docs, weights)
    assert mixed.columns == [*docs.columns, "copy"]
    got = mixed.collect()
    assert all((r.text, r._key, r.n) == (f"t{r.doc_id}", 5, 6) for r in got)
    copies = Counter(r.doc_id for r in got)
    assert Counter((r.doc_id, r["copy"]) for r in got) == Counter((d, k + 1) for d, n in copies.items() for k in range(n))
    for source, size in sizes.items():
        rate = len(rows) * weights.get(source, 0) / 15 / size
        counts = [copies[i] for i, s in rows if s == source]
        mean = sum(counts) / size
        assert mean == pytest.approx(rate, abs=5 * math.sqrt(rate / size))
        assert sum((c - mean) ** 2 for c in counts) / size == pytest.approx(rate, rel=0.5)
    again = mix_sources(docs.repartition(7), weights).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))
    order = [r.doc_id for r in got]
    assert sum(a < b for a, b in zip(order, order[1:])) / len(order) == pytest.approx(0.5, abs=0.1)


def test_mixing_odd_tables(spark):
    docs = spark.createDataFrame([(None, None), (1, None), (1, None)], "doc_id long, source string")
    counts = Counter(r.doc_id for r in mix_sources(docs, size_factor=4.0).collect())
    assert counts[1] % 2 == 0
    assert mix_sources(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, {"a": -1})


def test_documents_without_an_id_are_drawn_one_by_one(spark):
    rows = [(None, f"text {i}", "large") for i in range(600)] + [(i, "text", f"small {i % 6}") for i in range(120)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).filter("source = 'large'").collect()
    assert 60 < len(mixed) < 150  # 103 on average
    assert len({r.text for r in mixed}) > 50
