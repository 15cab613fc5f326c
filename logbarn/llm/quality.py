"""Quality rules whose cutoffs are certified on labelled documents.

A rule rejects a document if its score is above a cutoff.  For each stratum
(language) a cutoff is used only if labelled good documents prove, by exact
binomial bounds, that it rejects few of them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .tables import kept, read_table

WINDOW = 8
SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
NOT_CAPITALS = bytes(i for i in range(256) if not 65 <= i <= 90)
ASCII_WORD_CHARS = bytes(i for i in range(256) if i >= 128 or chr(i).isalnum()) + SPACES

#: Share of good documents that all rules together may reject in a stratum, and the chance that this fails.
RISK = 0.05
FAILURE = 0.05
#: Cutoffs tried for each rule: steps of 1/100 from 1 downwards.
STEPS = 100
#: A cutoff must reject this many labelled bad documents for each good one.
BAD_PER_GOOD = 20

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Scores from 0 to 1; high means bad.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "signs": ("n_signs", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeats": ("n_repeat_words", "n_words"),
    "sameness": ("n_words - n_distinct", "n_words"),
    "lines": ("n_dup_lines", "n_lines"),
}
MEASURES = [*COUNTS, "n_signs", "n_capitals", "n_distinct", "n_lines"]


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of words found at least twice in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(window):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
    order = np.argsort(windows)
    equal = windows[order[1:]] == windows[order[:-1]]
    if not equal.any():
        return 0
    found = np.unique(np.concatenate((order[1:][equal], order[:-1][equal])))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[found] += 1
    edges[found + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def measures(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for a whole text."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    spaces = len(raw) - len(raw.translate(None, SPACES))
    return (
        len(words), len(text) - spaces, len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
        repeated_words(words), len(raw.translate(None, ASCII_WORD_CHARS)), len(raw.translate(None, NOT_CAPITALS)),
        len(set(words)), len(lines),
    )


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def text_measures(texts: pa.Array) -> pa.Array:
    rows = np.array([measures(x.as_py()) for x in texts], np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], MEASURES)


def base_failed() -> Column:
    """Too short, or more than 30 % of the words in repeated windows."""
    return F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")


def score(rule: str) -> Column:
    """A rule's score from the measures; 0 where there is nothing to measure."""
    part, whole = RULES[rule]
    return F.expr(f"coalesce(try_divide({part}, {whole}), 0D)")


def upper_bound(rejected: int, good: int, failure: float) -> float:
    """Exact (Clopper-Pearson) upper bound of a rate after ``rejected`` of ``good``, wrong with chance ``failure``."""
    if good == 0 or rejected >= good:
        return 1.0
    low, high = rejected / good, 1.0
    logs = [math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1) for k in range(rejected + 1)]
    for _ in range(40):
        p = (low + high) / 2
        tail = sum(math.exp(c + k * math.log(p) + (good - k) * math.log1p(-p)) for k, c in enumerate(logs)) if p < 1 else 0
        low, high = (p, high) if tail > failure else (low, p)
    return high


def certified_cutoff(good: np.ndarray, bad: np.ndarray, risk: float, failure: float) -> float:
    """The most useful cutoff proven to reject at most ``risk`` of good documents; 1 (reject none) if there is none.

    ``good[i]`` and ``bad[i]`` count labelled documents that cutoff i / STEPS
    rejects.  Cutoffs are tested from the mildest on and testing stops at the
    first that fails, so the tests of one rule need no correction.
    """
    best, worth = 1.0, 0
    for i in range(STEPS - 1, -1, -1):
        if upper_bound(int(good[i]), int(good[-1]), failure) > risk:
            break
        gain = bad[i] - BAD_PER_GOOD * good[i]
        if gain > worth:
            best, worth = i / STEPS, gain
    return best


def certified_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = RISK, failure: float = FAILURE) -> DataFrame:
    """One row for each stratum with labels: ``_stratum`` and a cutoff ``cut_<rule>`` for each rule.

    ``measured`` has doc_id, stratum and the measures.  The failure chance is
    divided by the number of strata and rules, and the risk by the rules.
    Repeated labels of one id count once, as good if any of them does.
    """
    truth = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    judged = measured.where(~base_failed()).join(truth, "doc_id")
    scores = F.array(*[F.struct(F.lit(rule).alias("rule"), score(rule).alias("score")) for rule in RULES])
    each = judged.select("stratum", "quality", F.explode(scores).alias("s"))
    # a score is above cutoff i / STEPS for every i below its step
    step = F.least(F.ceil(F.col("s.score") * STEPS), F.lit(STEPS)).alias("step")
    counts = kept(each.groupBy("stratum", F.col("s.rule").alias("rule"), step).agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")
    ))
    tests = max(counts.select("stratum").distinct().count(), 1) * len(RULES)

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        stratum = rows["stratum"].iloc[0]
        found = {"_stratum": [None if pd.isna(stratum) else stratum]}
        for rule in RULES:
            part = rows[rows["rule"] == rule]
            above = []
            for kind in ("good", "bad"):
                steps = np.bincount(part["step"].clip(lower=0), weights=part[kind], minlength=STEPS + 1)
                above.append(np.append(steps[::-1].cumsum()[::-1][1:], steps.sum()))
            found[f"cut_{rule}"] = [certified_cutoff(*above, risk / len(RULES), failure / tests)]
        return pd.DataFrame(found)

    schema = "_stratum string, " + ", ".join(f"cut_{r} double" for r in RULES)
    return kept(counts.groupBy("stratum").applyInPandas(choose, schema))


def with_verdict(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``; a stratum without labels is held to the base rules only."""
    failed = base_failed()
    rejected = F.lit(False)
    for rule in RULES:
        rejected = rejected | (score(rule) > F.coalesce(F.col(f"cut_{rule}"), F.lit(1.0)))
    joined = measured.join(cutoffs, measured["stratum"].eqNullSafe(cutoffs["_stratum"]), "left")
    return joined.select(*[measured[c] for c in measured.columns], failed.alias("base_failed"), (~failed & ~rejected).alias("kept"))


def measured_rows(docs: DataFrame) -> DataFrame:
    """doc_id, stratum (the language) and the measures of each row."""
    return docs.select("doc_id", F.col("lang").alias("stratum"), text_measures("text").alias("m")).select("doc_id", "stratum", "m.*")


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, the base counts, ``base_failed`` and ``kept`` for each row of ``docs``.

    Null and empty texts have no words and fail.  Ties with a cutoff are kept.
    Without labels, or with too few to prove anything, only the base rules
    reject.  An empty table gives no rows.
    """
    measured = kept(measured_rows(docs))
    verdict = with_verdict(measured, certified_cutoffs(measured, labels))
    return verdict.select("doc_id", *COUNTS, "base_failed", "kept")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns unchanged."""
    cutoffs = certified_cutoffs(kept(measured_rows(docs)), labels)
    row = docs.select(F.struct(*docs.columns).alias("row"), F.col("lang").alias("stratum"), text_measures("text").alias("m"))
    return with_verdict(row.select("row", "stratum", "m.*"), cutoffs).where("kept").select("row.*")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts for all ``documents``, with cutoffs certified on ``labels``."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
