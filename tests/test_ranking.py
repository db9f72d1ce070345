"""Totals and top-k operators against brute force on random data with many ties."""

import random

import pytest

from trendrank.operators.ranking import count_by_key, sort_desc, sum_by_key, top_k, top_k_per_group, top_k_with_ties


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    keys = ["a", "B", "b", "", "ü", "z z", "UNKNOWN"] + [f"k{i}" for i in range(40)]
    return [(rng.choice("xyz"), rng.choice(keys), rng.choice([0, 1, 5, 5, 10, -3])) for _ in range(3000)]


@pytest.fixture(scope="module")
def df(spark, rows):
    return spark.createDataFrame(rows, "grp string, key string, v bigint").repartition(7)


def _totals(rows, by_group=False):
    out = {}
    for g, k, v in rows:
        key = (g, k) if by_group else k
        out[key] = out.get(key, 0) + v
    return out


def _order(item):
    return (-item[1], item[0].encode("utf-8"))


def test_sum_and_count(df, rows):
    sums = {r.key: (r.total, r.n) for r in sum_by_key(df, "key", "v", count="n").collect()}
    counts = {r.key: r["count"] for r in count_by_key(df, "key").collect()}
    totals = _totals(rows)
    assert {k: s for k, (s, _) in sums.items()} == totals
    assert {k: n for k, (_, n) in sums.items()} == counts
    assert sum(counts.values()) == len(rows)


def test_sort_and_top_k(df, rows):
    totals = sum_by_key(df, "key", "v")
    expected = sorted(_totals(rows).items(), key=_order)
    assert [(r.key, r.total) for r in sort_desc(totals, "total", "key").collect()] == expected
    for k in (1, 10, 100):
        got = [(r.rank, r.key, r.total) for r in top_k(totals, "total", "key", k).orderBy("rank").collect()]
        assert got == [(i + 1, key, total) for i, (key, total) in enumerate(expected[:k])]


def test_top_k_per_group(df, rows):
    totals = sum_by_key(df, ["grp", "key"], "v")
    got = sorted((r.grp, r.rank, r.key, r.total) for r in top_k_per_group(totals, "grp", "total", "key", 3).collect())
    expected = []
    by_group = {}
    for (g, k), t in _totals(rows, by_group=True).items():
        by_group.setdefault(g, []).append((k, t))
    for g, items in by_group.items():
        for i, (k, t) in enumerate(sorted(items, key=_order)[:3]):
            expected.append((g, i + 1, k, t))
    assert got == sorted(expected)


@pytest.mark.parametrize("k", [1, 3, 10, 1000])
def test_top_k_with_ties(df, rows, k):
    totals = sum_by_key(df, "key", "v")
    t = _totals(rows)
    expected = sorted((1 + sum(1 for x in t.values() if x > v), key, v) for key, v in t.items())
    expected = [e for e in expected if e[0] <= k]
    got = sorted((r.rank, r.key, r.total) for r in top_k_with_ties(totals, "total", k).collect())
    assert got == expected
