"""How document filters overlap, and what each costs at each place in a chain of filters."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.llm.term_matrix import row_totals, term_matrix

AUDIT_SCHEMA = "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"


def failed_filters(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``lang`` and whether it fails each of five filters.

    A: fewer than 200 words.  B: less than half of the words differ.  C: over 3 %
    of the characters are capitals A-Z.  D: one of ``# $ % & * |`` occurs.  E: a
    document with a smaller id has the same text.  Null texts count as empty;
    documents without an id neither fail E nor make others fail it.
    """
    text = F.coalesce("text", F.lit(""))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    flagged = docs.select("doc_id", "lang", text.alias("text"), (100 * capitals > 3 * F.length(text)).alias("C"), text.rlike("[#$%&*|]").alias("D"), F.sha2(text.cast("binary"), 256).alias("digest"))
    matrix, _ = term_matrix(flagged, ["doc_id", "lang", "C", "D", "digest"])
    measured = row_totals(matrix)
    # Only texts of several documents are looked up; a text with very many is one row here.
    copied = docs.groupBy(F.sha2(text.cast("binary"), 256).alias("digest")).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    words, different = F.col("n_words"), F.col("n_different")
    return measured.join(copied.select("digest", "first"), "digest", "left").select(
        "doc_id", "lang", (words < 200).alias("A"), (100 * different < 50 * words).alias("B"), "C", "D", F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False)).alias("E"))


def audit_orders(judged: DataFrame, filters: Mapping[str, Column], part: Column, good: Column, toxic: Column) -> DataFrame:
    """What each filter removes at each step of every order of the filters, for each part of a table.

    ``filters`` names the conditions under which a document fails, by one letter
    each.  Documents are counted by the set of filters that they fail; all orders
    follow from these counts.  ``shapley`` sums what a filter removes over all
    orders.  Conditions that are null count as false.
    """
    letters = "".join(filters)
    fails = sum((F.coalesce(c, F.lit(False)).cast("int") * 2**i for i, c in enumerate(filters.values())), F.lit(0))
    counts = judged.groupBy(part.alias("part"), fails.alias("fails")).agg(
        F.count(F.lit(1)).alias("all"), F.count_if(good).alias("good"), F.count_if(toxic).alias("toxic"))

    def report(rows: pd.DataFrame) -> pd.DataFrame:
        """``rows``: at most one for each set of filters."""
        total, good, toxic = (rows[name].to_numpy() for name in ("all", "good", "toxic"))
        sets = rows["fails"].to_numpy()
        failing = {letter: sets >> i & 1 == 1 for i, letter in enumerate(letters)}
        size = sum(failing.values())
        # Each filter of a set is the first of it in the same number of orders.
        share = {letter: int((total[own] * (factorial(len(letters)) // size[own])).sum()) for letter, own in failing.items()}
        alone = {letter: int(total[own & (size == 1)].sum()) for letter, own in failing.items()}
        found = []
        for order in permutations(letters):
            left = np.ones(len(rows), bool)
            for step, letter in enumerate(order, 1):
                own = failing[letter]
                removed, redundant = left & own, ~left & own
                left = left & ~own
                found.append((rows["part"].iloc[0], "".join(order), step, total[left].sum(), total[removed].sum(), total[redundant].sum(), alone[letter], good[removed].sum(), toxic[removed].sum(), share[letter]))
        return pd.DataFrame(found, columns=[field.split()[0] for field in AUDIT_SCHEMA.split(", ")])

    return counts.groupBy("part").applyInPandas(report, AUDIT_SCHEMA)


def audit_document_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit_orders`` for the five document filters, by language (null: empty).

    ``labels`` say which documents are of good quality and which are toxic; one
    label of several is enough, and documents without one are neither.
    """
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = failed_filters(docs).join(known, "doc_id", "left")
    return audit_orders(judged, {letter: F.col(letter) for letter in "ABCDE"}, F.coalesce("lang", F.lit("")), F.col("good"), F.col("toxic"))
