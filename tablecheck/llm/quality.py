"""Quality rules for documents, applied as a short-circuit cascade.

Everything is built-in DataFrame functions.  Each rule's cost and the share of
documents it rejects are estimated on a sample; rules then run in the order of
rejections per cost, and a document that one rule rejects meets no further
rule.  The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.tasks import require, text_column

_BLANK = r"[\x20\x09-\x0D]+"
WINDOW = 5  # words in a window that counts as repeated


def words(text: Column) -> Column:
    """Runs of characters other than space and ASCII control white space."""
    return F.filter(F.split(text, _BLANK), lambda w: w != "")


def word_chars(found: Column) -> Column:
    return F.length(F.array_join(found, "")).cast("long")


def symbols(text: Column) -> Column:
    return F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    def count(lines: Column) -> Column:
        return F.size(lines) - F.size(F.array_distinct(lines))

    return _let(F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), count).cast("long")


def repeated_words(found: Column) -> Column:
    """Words inside windows of five words that occur twice or more in the text."""
    def windows(w: Column) -> Column:
        last = F.size(w) - WINDOW
        return F.when(last >= 1, F.transform(
            F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
            lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])))

    def covered(hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = _let(pairs, lambda p: F.filter(p, lambda x, k: (
            x.h.eqNullSafe(F.get(p, k - 1).h) | x.h.eqNullSafe(F.get(p, k + 1).h))))
        starts = F.array_sort(F.transform(same, lambda x: x.i))
        # Each window adds the words that the one before it does not cover.
        return _let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, k: F.when(k == 0, WINDOW)
                        .otherwise(F.least(F.lit(WINDOW), x - F.get(s, k - 1)))),
            F.lit(0), lambda total, x: total + x))

    def repeats(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(0)

    return F.coalesce(_let(found, lambda w: _let(windows(w), repeats)), F.lit(0)).cast("long")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once per row, however often used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


#: Measures by name, each from the text and its words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, found: F.size(found).cast("long"),
    "word_chars": lambda text, found: word_chars(found),
    "n_symbols": lambda text, found: symbols(text),
    "n_dup_lines": lambda text, found: repeated_lines(text),
    "n_repeat_words": lambda text, found: repeated_words(found),
}


@dataclass(frozen=True)
class QualityRule:
    """A rule rejects a document where ``fails``, an SQL condition over the
    ``measures`` it names, is true."""

    name: str
    fails: str
    measures: tuple[str, ...]


#: Rules that every document must pass whatever else is asked of it.
BASE_RULES = (
    QualityRule("too_short", "n_words < 10", ("n_words",)),
    QualityRule("repetitive", "100 * n_repeat_words > 20 * n_words", ("n_words", "n_repeat_words")),
)
RULES = (
    QualityRule("symbols", "5 * n_symbols > n_words", ("n_words", "n_symbols")),
    QualityRule("repeated_lines", "n_dup_lines >= 5 and 10 * n_dup_lines > n_words", ("n_words", "n_dup_lines")),
    QualityRule("word_length", "word_chars < 2 * n_words or word_chars > 25 * n_words",
                ("n_words", "word_chars")),
)


def order_rules(docs: DataFrame, rules: Sequence[QualityRule], sample_rows: int = 500) -> list[QualityRule]:
    """The rules by documents rejected per second, measured on at most
    ``sample_rows`` rows; rules that reject none there come last, cheapest first."""
    sample = docs.select(text_column(docs).alias("text")).limit(sample_rows).persist()
    rows = max(sample.count(), 1)
    ranked = []
    for place, rule in enumerate(rules):
        began = time.perf_counter()
        rejected = measure(sample, rule.measures).agg(F.count_if(F.expr(rule.fails))).first()[0]
        cost = time.perf_counter() - began
        ranked.append((-rejected / rows / cost, cost, place))
    sample.unpersist()
    return [rules[place] for *_, place in sorted(ranked)]


def measure(docs: DataFrame, names: Sequence[str] = tuple(MEASURES)) -> DataFrame:
    """``docs`` with the named measures of its text; columns that have such a
    name are replaced.  A null text has no words."""
    text = text_column(docs)
    # As a generated column the words are split once per row, also where a filter uses them.
    rows = docs.drop(*names).select("*", F.explode(F.array(words(text))).alias("__words"))
    return rows.select("*", *[MEASURES[n](text, F.col("__words")).alias(n) for n in names]).drop("__words")


def judge(docs: DataFrame, rules: Sequence[QualityRule] = RULES,
          base_rules: Sequence[QualityRule] = BASE_RULES, sample_rows: int = 500) -> DataFrame:
    """``docs`` with all measures, ``base_failed``, ``rejected_by`` (the first
    rule of the cascade that rejects the document, else null) and ``kept``.

    Null and empty texts have no words and fail the base rules.  Rows are
    judged one by one, so repeated rows get equal verdicts.  Columns that have
    the name of a result are replaced.
    """
    require(docs, "text")
    verdict = F.lit(None).cast("string")
    for rule in reversed(order_rules(docs, [*base_rules, *rules], sample_rows)):
        verdict = F.when(F.expr(rule.fails), rule.name).otherwise(verdict)
    base = F.lit(False)
    for rule in base_rules:
        base = base | F.expr(rule.fails)
    return (measure(docs.drop("base_failed", "rejected_by", "kept"))
            .withColumns({"base_failed": base, "rejected_by": verdict})
            .withColumn("kept", F.col("rejected_by").isNull()))


def keep_good(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with all their columns."""
    rows = docs.select(F.struct("*").alias("__row"), "text")
    return judge(rows, rules).where("kept").select("__row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge(docs.select("doc_id", "text")).drop("text").select(
        "doc_id", *MEASURES, "base_failed", "kept", "rejected_by")
