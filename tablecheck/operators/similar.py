"""Pairs of similar texts, found without comparing all pairs.

If few edits turn one text into another, then deleting as many characters from each
can make them equal.  Every text is listed under all its forms with so many characters
deleted, and only texts that share a form are compared.  The number of forms grows
with the length to the power of the edits, so long texts are listed under parts
instead: of one more part than edits, at least one is left as it is, at most
so many places away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts longer than this are listed under parts.
LONG = 80


def folded(text: Column) -> Column:
    """Lower case, without white space at the ends and with one space for each
    run of it inside."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def _deletions(text: Column, edits: int, start: Column) -> Column:
    """The text and its forms with up to ``edits`` characters from ``start`` on deleted."""
    if edits == 0:
        return F.array(text)
    shorter = F.transform(F.sequence(start, F.length(text)), lambda i: _deletions(
        F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))), edits - 1, i))
    return F.when(F.length(text) >= start, F.concat(F.array(text), F.flatten(shorter))).otherwise(F.array(text))


def _parts(text: Column, edits: int) -> tuple[Column, Column]:
    """Keys of the text's own parts, and keys of all places where another text
    may hold a part of such a text unchanged."""
    size = F.length(text)

    def key(length: Column, k: int, shift: Column) -> Column:
        start = F.floor(length * k / (edits + 1)).cast("int")
        end = F.floor(length * (k + 1) / (edits + 1)).cast("int")
        return F.xxhash64(length, F.lit(k), F.substring(text, start + shift + 1, end - start))

    near = range(-edits, edits + 1)
    own = F.array(*[key(size, k, F.lit(0)) for k in range(edits + 1)])
    others = F.array(*[key(size + more, k, F.lit(shift)) for k in range(edits + 1) for more in near for shift in near])
    return own, others


def similar_texts(texts: DataFrame, column: str, max_edits: int = 2) -> DataFrame:
    """Pairs ``a`` < ``b`` of different texts of ``column`` at most ``max_edits``
    apart, and ``edits``, the fewest insertions, deletions and replacements of one
    character.  Repeated texts count once; nulls are left out."""
    known = texts.select(F.col(column).alias("t")).where("t is not null").distinct()
    short = known.where(F.length("t") <= LONG)
    forms = short.select("t", F.explode(F.array_distinct(F.transform(
        _deletions(F.col("t"), max_edits, F.lit(1)), lambda x: F.xxhash64(x)))).alias("form"))
    pairs = forms.toDF("a", "form").join(forms.toDF("b", "form"), "form").where("a < b").select("a", "b")
    own, others = _parts(F.col("t"), max_edits)
    long = known.where(F.length("t") > LONG - max_edits)
    held = long.select(F.col("t").alias("x"), F.explode(own).alias("form"))
    asked = long.select(F.col("t").alias("y"), F.explode(F.array_distinct(others)).alias("form"))
    far = held.join(asked, "form").where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    return (pairs.union(far).distinct().withColumn("edits", F.levenshtein("a", "b", max_edits))
            .where(F.col("edits") >= 0))
