"""The text operators on small rows, many of them odd.  All texts, names and credentials are made up for the tests."""

import itertools
import math
import random

import numpy as np
import pytest

from trendrank.llm import jaccard_join, pieces, quality_rules, queries, secret_scan, shingles, toxicity

SCHEMA = "doc_id bigint, text string, score double, node string"


def words(seed, n):
    make = random.Random(seed)
    return ["".join(make.choice("aeiou") + make.choice("bcdfglmnprst") for _ in range(make.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Nulls, empty and very long texts, repeated rows, and columns named like the operators' own."""
    long = " ".join(words(1, 20_000))
    rows = [(1, None, None, None), (2, "", 1.0, "x"), (None, "no id at all", 2.0, "y"), (3, long, 3.0, "z"), (3, long, 3.0, "z"), (4, " \n\t ", 4.0, None), (5, "x" * 5000, 5.0, None), (6, "漢字🙂 é", 6.0, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_linked_groups_of_near_copies(spark):
    """A chain of small changes ends far from its start, yet is one group; other texts with a common passage stay apart."""
    common, text, rows = words(7, 60), words(8, 200), []
    for i in range(30):
        text = [*text[:i * 6], f"new{i}", *text[i * 6 + 1:]]
        rows.append((i, " ".join(text)))
    rows += [(100 + i, " ".join(common + words(50 + i, 12 + i))) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicate_groups(docs).collect()}
    assert all(got[i] == 0 for i in range(30))
    assert all(got[100 + i] == 100 + i for i in range(30))


def test_groups_stay_the_same_where_regions_are_joined_again(spark, monkeypatch):
    """Made-up texts of one long passage with some words replaced, so that all share frequent shingles."""
    common, rows = words(7, 120), []
    for i in range(60):
        text, make = list(common), random.Random(i)
        for k in make.sample(range(120), i % 7):
            text[k] = f"new{make.randrange(40)}"
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    sets = [{tuple(text.split()[k:k + 4]) for k in range(117)} for _, text in rows]
    least = list(range(60))
    for _ in rows:
        least = [min(least[j] for j in range(60) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])) for i in range(60)]
    assert len(set(least)) > 2
    for direct in (jaccard_join.DIRECT, 8):
        monkeypatch.setattr(jaccard_join, "DIRECT", direct)
        assert {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicate_groups(docs).collect()} == dict(enumerate(least))


def test_texts_with_a_common_passage_are_told_apart_without_storing_them(spark, monkeypatch, tmp_path):
    common = words(7, 600)
    rows = [(i, " ".join(common + words(100 + i, 60))) for i in range(400)]
    monkeypatch.setattr(jaccard_join, "scratch_path", lambda _, name: str(tmp_path / f"{name}-{len(list(tmp_path.iterdir()))}"))
    groups = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert groups.where("component_id != doc_id").isEmpty()
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < sum(len(text) for _, text in rows)


def test_marks_rule_out_large_unlike_sets_but_no_linked_ones():
    make = np.random.default_rng(5)
    for size in (300, 3_000, 20_000):
        one, other = (np.unique(make.integers(0, 2**63, size, np.uint64)) for _ in range(2))
        changed = np.concatenate([one[size // 20:], other[:size // 20]])
        far, near = (np.bitwise_count((jaccard_join.set_marks(one) ^ jaccard_join.set_marks(x)).view(np.uint64)).sum() for x in (other, changed))
        assert near <= 2 * (size // 20) < 2 * size * 15 / 185 < far


def test_linked_sets_share_a_part():
    make = np.random.default_rng(3)
    for size in range(7, 120):
        one = np.unique(make.integers(0, 2**63, size, np.uint64))
        drop = 15 * size // 200
        other = np.unique(np.concatenate([one[drop:], make.integers(0, 2**63, drop, np.uint64)]))
        shared = len(np.intersect1d(one, other))
        if shared * 100 >= 85 * (len(one) + len(other) - shared):
            assert np.intersect1d(jaccard_join.set_parts(one, 85)[0], jaccard_join.set_parts(other, 85)[0]).size


def test_a_set_is_filed_under_few_shingles_and_still_meets_linked_sets():
    make = np.random.default_rng(4)
    for size in range(1, 400, 7):
        one = np.unique(make.integers(0, 2**63, size, np.uint64))
        other = one[15 * size // 100:]
        frequent = one[::2]
        levels = make.integers(1, 8, len(frequent)).astype(np.uint64)
        parts = [jaccard_join.set_parts(codes, 85, frequent, levels)[0] for codes in (one, other)]
        assert np.intersect1d(*parts).size
        assert len(parts[0]) <= 0.15 * size + 1


def test_word_codes_tell_the_same_words_apart_as_splitting():
    long = "y" * 80
    text = f" Ab  cd\tAB\ncD é {long}\x0b{long.upper()}\x1cz "
    codes, found = shingles.spaced_word_codes(text.encode()), shingles.spaced_words(text.encode())
    assert [codes.tolist().index(c) for c in codes.tolist()] == [found.index(w) for w in found]
    assert not len(shingles.spaced_word_codes(b"")) and not len(shingles.spaced_word_codes(b" \n"))


def test_formats_find_credentials_without_a_keyword():
    make = random.Random(6)
    known = ["".join(make.choice("0123456789abcdef") for _ in range(20)) for _ in range(300)]
    formats = {"assign": secret_scan.Format(known)}
    assert [s[2] for s in secret_scan.scan("see 0a1b2c3d4e5f6a7b8c9d here", formats)] == ["format"]
    assert not secret_scan.scan("see thelongword2024continues here", formats)
    assert [s[2] for s in secret_scan.scan('Token: "abcdef1" ', formats)] == ["assign"]
    assert not secret_scan.scan("ſecret: abcdefg, token: abc", formats)


def test_formats_keep_lengths_and_find_held_out_credentials():
    """The credentials are made up for the test: two forms under one keyword."""
    make = random.Random(9)
    known = ["".join(make.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(40)) for _ in range(500)]
    known += ["sk-" + "".join(make.choice("0123456789abcdef") for _ in range(24)) for _ in range(500)]
    learnt = secret_scan.Format(known[:400] + known[500:900])
    held_out = known[400:500] + known[900:]
    assert sum(secret_scan.scan(f"see {c} here", {"assign": learnt}) == [(4, 4 + len(c), "format")] for c in held_out if not secret_scan.HEX.search(c)) >= 0.95 * 100
    assert sum(learnt.score(c) >= learnt.least for c in held_out) >= 0.95 * len(held_out)
    for wrong in (known[0] + known[1][:36], known[0][:16] + "0" * 60, known[0][:30], known[600][:20], known[600] + "0"):
        assert learnt.score(wrong) == -math.inf
    assert len(learnt.next) < 200


def test_measures_replace_columns_of_the_same_names(spark):
    docs = spark.createDataFrame([(1, "two words", -5, "x", True), (2, None, -5, "y", None)], "doc_id bigint, text string, N_words bigint, quality string, kept boolean")
    judged = quality_rules.judge_quality(docs)
    assert len({c.lower() for c in judged.columns}) == len(judged.columns)
    assert {r["doc_id"]: r["n_words"] for r in judged.collect()} == {1: 2, 2: 0}


def test_formats_find_short_credentials():
    """The credentials are made up for the test."""
    make = random.Random(8)
    known = ["k" + "".join(make.choice("0123456789") for _ in range(8)) for _ in range(300)]
    formats = {"assign": secret_scan.Format(known)}
    assert secret_scan.scan("see k20417733 here", formats) == [(4, 13, "format")]
    assert not secret_scan.scan("see covid19, windows10 and k2 here", formats)
