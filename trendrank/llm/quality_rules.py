"""Quality filtering by weak supervision: rules vote or abstain, and their accuracies are estimated from how they agree.

All work is done with built-in DataFrame functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.operators.staging import computed_once
from trendrank.session import checkpoint_root, scratch_path

#: Each rule votes good (1), bad (0) or abstains (null) on the measures of a text.
RULES = {
    "few_symbols": "CASE WHEN n_symbols * 50 <= n_words THEN 1 WHEN n_symbols * 5 >= n_words THEN 0 END",
    "few_capitals": "CASE WHEN n_capitals * 5 <= word_chars THEN 1 WHEN n_capitals * 2 >= word_chars THEN 0 END",
    "few_marks": "CASE WHEN n_marks * 50 <= n_words THEN 1 WHEN n_marks * 5 >= n_words THEN 0 END",
    "few_repeated_words": "CASE WHEN n_repeat_words * 10 <= n_words THEN 1 WHEN n_repeat_words * 10 >= n_words * 4 THEN 0 END",
    "few_repeated_lines": "CASE WHEN n_dup_lines = 0 THEN 1 WHEN n_dup_lines * 2 >= n_lines THEN 0 END",
    "usual_word_length": "CASE WHEN word_chars BETWEEN n_words * 3 AND n_words * 9 THEN 1 WHEN word_chars < n_words * 2 OR word_chars > n_words * 12 THEN 0 END",
}
#: ASCII white space, for a character class.
SPACE = "\\x20\\x09-\\x0D"
VOTES = [f"vote_{name}" for name in RULES]
MEASURES = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_marks", "n_lines", "n_dup_lines", "n_repeat_words")


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules judge, over whole texts; null counts as empty.

    n_words, word_chars (code points in words), n_symbols, n_capitals and
    n_marks (exclamation and question marks), n_lines (with a word) and
    n_dup_lines (those equal to an earlier one), n_repeat_words (words in
    three-word windows that the text has twice or more).  They replace columns of
    the same names, as do the votes and verdicts that follow from them.
    """
    own = [c for c in docs.columns if c.lower() not in (*MEASURES, *VOTES, "quality", "kept")]

    def with_columns(rows: DataFrame, drop: tuple[str, ...] = (), **columns: Column) -> DataFrame:
        return computed_once(rows.select(*[c for c in rows.columns if c not in drop], *[c.alias(n) for n, c in columns.items()]))

    rows = with_columns(
        docs.select(F.struct(*own).alias("_row"), F.coalesce(F.col(text), F.lit("")).alias("_text")),
        _words=F.array_remove(F.split("_text", f"[{SPACE}]+"), ""),
        _lines=F.filter(F.split("_text", "\n"), lambda line: line.rlike(f"[^{SPACE}]")),
        n_symbols=F.length(F.regexp_replace("_text", "[^#*$%&|<>]+", "")).cast("bigint"),
        n_capitals=F.length(F.regexp_replace("_text", "[^\\p{Lu}]+", "")).cast("bigint"),
        n_marks=F.length(F.regexp_replace("_text", "[^!?]+", "")).cast("bigint"),
    )
    rows = with_columns(
        rows, drop=("_text", "_words", "_lines"),
        n_words=F.size("_words").cast("bigint"),
        word_chars=F.length(F.array_join("_words", "")).cast("bigint"),
        n_lines=F.size("_lines").cast("bigint"),
        n_dup_lines=(F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        # Windows sorted by their code, so that equal ones are neighbours.
        _windows=F.expr("sort_array(transform(slice(_words, 1, greatest(size(_words) - 2, 0)), (w, i) -> struct(xxhash64(w, _words[i + 1], _words[i + 2]) AS code, i AS place)))"),
    )
    rows = with_columns(
        rows, drop=("_windows",),
        _places=F.expr("""sort_array(transform(
            filter(transform(_windows, (w, i) -> struct(w.place AS place, (i > 0 AND _windows[greatest(i - 1, 0)].code = w.code) OR coalesce(get(_windows, i + 1).code = w.code, false) AS again)), x -> x.again),
            x -> x.place))"""),
    )
    # Each repeated window adds the words up to the next one, three at most.
    covered = F.expr("aggregate(transform(_places, (p, i) -> least(3, coalesce(get(_places, i + 1) - p, 3))), 0L, (a, b) -> a + b)")
    return computed_once(rows.select("_row", *MEASURES[:-1], covered.alias(MEASURES[-1]))).select("_row.*", *MEASURES)


def with_votes(measured: DataFrame) -> DataFrame:
    return measured.select("*", *[F.expr(rule).cast("int").alias(vote) for vote, rule in zip(VOTES, RULES.values())])


#: The largest share of good texts that a rule may be taken to vote bad on.
MOST_FALSE_ALARMS = 0.005


@dataclass
class RuleAccuracies:
    """The share of good texts, and how often each rule votes bad, votes good and abstains, on good and on bad texts."""

    good: float
    on_good: list[tuple[float, float, float]]
    on_bad: list[tuple[float, float, float]]

    def posterior(self) -> Column:
        """The probability that a text is good, given its votes."""
        # The vote picks the weight from a table, so the plan's code is the same for all rates.
        weights = [math.log(g / b) for good, bad in zip(self.on_good, self.on_bad) for g, b in zip(good, bad)]
        prior = math.log(self.good / (1 - self.good))
        table = F.array(*[F.lit(w + prior * (i < 3)) for i, w in enumerate(weights)])
        odds = sum((F.get(table, F.coalesce(F.col(v), F.lit(2)) + 3 * i) for i, v in enumerate(VOTES)), F.lit(0.0))
        return 1 / (1 + F.exp(-odds))


def estimate_accuracies(voted: DataFrame, rounds: int = 20) -> RuleAccuracies:
    """Expectation-maximisation over all texts, which enter as counts of equal votes.

    The first guess is that rules seldom vote bad on good texts, and the limit
    on false alarms keeps it so.  An empty table leaves the first guess.
    """
    rates = RuleAccuracies(0.8, [(0.005, 0.795, 0.2)] * len(VOTES), [(0.3, 0.5, 0.2)] * len(VOTES))
    checkpoint_root(voted.sparkSession)
    # At most three to the power of the number of rules rows, whatever the input.
    patterns = voted.groupBy(*VOTES).agg(F.count("*").alias("n")).coalesce(1).checkpoint()
    for _ in range(rounds):
        good = F.col("n") * F.col("p")
        sums = computed_once(patterns.withColumn("p", rates.posterior())).agg(
            F.sum("n"), F.sum(good),
            *[F.sum(F.when(F.col(v) == vote, weight)) for v in VOTES for vote in (0, 1) for weight in (good, F.col("n"))],
        ).first()
        if not sums[0]:
            break
        total, total_good = float(sums[0]), sums[1]
        on_good, on_bad = [], []
        for i in range(2, len(sums), 4):
            no_good, no, yes_good, yes = (x or 0.0 for x in sums[i:i + 4])
            alarms = min(MOST_FALSE_ALARMS, (no_good + 0.1) / (total_good + 1))
            yes_share = min(0.99 - alarms, (yes_good + 1) / (total_good + 3))
            on_good.append((alarms, yes_share, 1 - alarms - yes_share))
            bad = [x + 1 for x in (no - no_good, yes - yes_good, total - no - yes - (total_good - no_good - yes_good))]
            on_bad.append(tuple(x / sum(bad) for x in bad))
        rates = RuleAccuracies(min(0.99, max(0.5, total_good / total)), on_good, on_bad)
    return rates


def judge_quality(docs: DataFrame, text: str = "text", least: float = 0.25) -> DataFrame:
    """``docs`` with the measures, ``quality`` (the probability that a text is good) and ``kept`` (at least ``least``)."""
    # Stored, since the estimate and the verdict both read it; texts are measured once.
    path = scratch_path(docs.sparkSession, "measures")
    measures(docs, text).write.parquet(path)
    voted = with_votes(docs.sparkSession.read.parquet(path))
    rates = estimate_accuracies(voted)
    return voted.withColumn("quality", rates.posterior()).withColumn("kept", F.col("quality") >= least).drop(*VOTES)
