"""The audit of filters, the term matrix and the quality classifier.  All texts are made up for the tests."""

import re
import zlib
from collections import Counter
from itertools import permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendrank.llm import filter_audit, queries, term_matrix
from trendrank.llm.subword_classifier import fit_subwords, label_probability

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_audit(docs, labels):
    """Every order of the filters, run one after the other over plain rows."""
    good = {r["doc_id"] for r in labels if r["quality"] == 1} - {None}
    toxic = {r["doc_id"] for r in labels if r["toxic"] == 1} - {None}
    first = {}
    for r in docs:
        if r["doc_id"] is not None:
            first[r["text"] or ""] = min(r["doc_id"], first.get(r["text"] or "", r["doc_id"]))
    judged = Counter()
    for r in docs:
        text, own = r["text"] or "", r["doc_id"]
        found = WORD.findall(text)
        fails = {"A": len(found) < 200, "B": 100 * len(set(found)) < 50 * len(found), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": re.search(r"[#$%&*|]", text), "E": own is not None and first[text] < own}
        judged[r["lang"] or "", "".join(x for x in fails if fails[x]), own in good, own in toxic] += 1
    rows, total = [], Counter()
    for part in {key[0] for key in judged}:
        own = [(set(fails), g, t, n) for (p, fails, g, t), n in judged.items() if p == part]
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                removed, left, before = [r for r in left if letter in r[0]], [r for r in left if letter not in r[0]], left
                count = [sum(r[3] for r in x) for x in (left, removed, [r for r in own if letter in r[0] and r not in before], [r for r in own if r[0] == {letter}],
                                                        [r for r in removed if r[1]], [r for r in removed if r[2]])]
                total[part, letter] += count[1]
                rows.append((part, "".join(order), step, *count))
    return sorted((*r, total[r[0], r[1][r[2] - 1]]) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_equals_running_every_order(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    docs, labels = (spark.read.parquet(f"{base}/{name}.parquet").collect() for name in ("documents", "labels"))
    assert sorted(map(tuple, queries.filter_interactions(spark, base).collect())) == expected_audit(docs, labels)


def test_audit_of_odd_and_empty_tables(spark):
    long = " ".join(f"w{i % 30000}" for i in range(60_000))
    rows = [(1, None, None, "x"), (2, "", None, "x"), (None, "", "aa", "x"), (3, long, "aa", "x"), (3, long, "aa", "x"), (4, long, "aa", "x"), (5, "A\x0b\x1fB c", "aa", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, `row` string")
    labels = spark.createDataFrame([(3, 1, None), (3, 0, 1), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    found = filter_audit.audit_document_filters(docs, labels)
    assert sorted(map(tuple, found.collect())) == expected_audit(docs.collect(), labels.collect())
    assert filter_audit.audit_document_filters(docs.limit(0), labels).count() == 0


def test_matrix_holds_every_word_of_every_text(spark):
    make = Random(1)
    texts = [" ".join(make.choice(["a", "B", "b", "é", "漢", f"r{i}"]) for _ in range(make.randint(0, 40))) for i in range(60)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    matrix, dictionary = term_matrix.term_matrix(docs, ["doc_id"], shard_entries=50)
    words = {r["term"]: r["word"] for r in dictionary.collect()}
    assert sorted(words) == list(range(1, len(words) + 1)) and [words[i] for i in sorted(words)] == sorted(words.values(), key=str.encode)
    found = {}
    for shard in matrix.collect():
        for i, row in enumerate(shard["rows"]):
            own = slice(*shard["starts"][i:i + 2])
            found[row["doc_id"]] = {words[t]: n for t, n in zip(shard["terms"][own], shard["counts"][own])}
    assert found == {i: dict(Counter((t or "").split())) for i, t in enumerate(texts)}
    totals = {r["doc_id"]: (r["n_words"], r["n_different"]) for r in term_matrix.row_totals(matrix).collect()}
    assert totals == {i: (len((t or "").split()), len(set((t or "").split()))) for i, t in enumerate(texts)}


def test_quality_of_held_out_documents(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    scored = queries.quality_scores(spark, base).collect()
    assert len(scored) == spark.read.parquet(f"{base}/documents.parquet").count()
    assert all(0 <= r["score"] <= 1 and r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in scored)
    held = [(labels[r["doc_id"]], r["predicted"]) for r in scored if r["held_out"] and r["doc_id"] in labels]
    bad, good = ([p for q, p in held if q == quality] for quality in (0, 1))
    assert len(bad) > 100 and np.mean(bad) < 0.1 and np.mean(good) > 0.98


def test_quality_with_little_to_learn(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 1), (None, "no id", 2), (3, "a a a", 3), (3, "a a a", 4), (4, "x" * 100_000, 5)], "doc_id bigint, text string, label int")
    for rows in ([], [(1, 1), (2, 1), (9, 0), (None, 1), (3, None), (4, 7)], [(1, 1), (1, 0), (3, 0)]):
        labels = spark.createDataFrame(rows, "doc_id bigint, quality int")
        model = fit_subwords(docs, labels)
        assert docs.where(label_probability(F.col("text"), model).between(0, 1)).count() == 6
        assert docs.limit(0).where(label_probability(F.col("text"), model).between(0, 1)).count() == 0
