"""Evaluate a suite of rules over a table in one pass.

``validate`` adds one Boolean flag per error code to the rows (a single
projection: no shuffle, no Python).  Every output of a ``ValidationResult``
is derived from those flags:

* ``failures()``: long table ``(row_id, error)``;
* ``annotated()``: every row once per error, or once with a null error;
* ``annotated(first_only=True)``: every row once, with its first error in
  declared order (the same as ranking the failures per row, with no shuffle);
* ``summary()``: failing rows per error, from one global aggregation;
* ``verdict()`` and ``table_failures()``: the table's pass/fail line and the
  findings that belong to no row (table rules, schema contract, rules that do
  not resolve against the table).

Rows are identified by the suite's ``row_id`` column, which must be unique.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, FloatType, LongType, NumericType, StringType,
                               StructField, StructType)

from tablecheck.rules import Rule, Suite

FINDINGS_SCHEMA = StructType([
    StructField("error", StringType(), False),
    StructField("failing_rows", LongType(), True),
    StructField("detail", StringType(), True),
])

_FLAG = "__flag_"
_PLAIN = re.compile(r"^[A-Za-z0-9_]+$")


@dataclass
class ValidationResult:
    """Flags for every row plus what was found about the table itself."""

    source: DataFrame
    flagged: DataFrame
    suite: Suite
    codes: list[str]
    table_rules: list[Rule]
    schema_findings: list[tuple[str, str]]
    unresolved: list[tuple[str, str]]

    # Flag columns ---------------------------------------------------------
    @property
    def row_id(self) -> str:
        return self.suite.row_id

    @property
    def columns(self) -> list[str]:
        return list(self.source.columns)

    def _memo(self, key: str, build) -> Column:
        """Expressions are names and functions of the flags, so each is built
        once per result and reused (fewer calls into the JVM)."""
        cache = self.__dict__.setdefault("_columns", {})
        if key not in cache:
            cache[key] = build()
        return cache[key]

    def flag(self, code: str) -> Column:
        return self._memo("flag:" + code, lambda: F.col(_FLAG + str(self.codes.index(code))))

    def _sql(self) -> bool:
        """Whether the expressions below can be written as SQL text: one call
        into the JVM each instead of one per code (codes must be plain)."""
        return bool(self.codes) and all(_PLAIN.match(c) for c in self.codes)

    def _whens(self) -> list[str]:
        return [f"CASE WHEN `{_FLAG}{i}` THEN '{c}' END" for i, c in enumerate(self.codes)]

    def _when(self, code: str) -> Column:
        return self._memo("when:" + code, lambda: F.when(self.flag(code), F.lit(code)))

    def any_failure(self) -> Column:
        def build():
            if not self.codes:
                return F.lit(False)
            if self._sql():
                return F.expr(" OR ".join(f"`{_FLAG}{i}`" for i in range(len(self.codes))))
            out = self.flag(self.codes[0])
            for c in self.codes[1:]:
                out = out | self.flag(c)
            return out
        return self._memo("any", build)

    def error_codes(self) -> Column:
        """Array of the row's failing codes in declared order, with nulls for passes."""
        def build():
            if not self.codes:
                return F.array().cast("array<string>")
            if self._sql():
                return F.expr("array(" + ", ".join(self._whens()) + ")")
            return F.array(*[self._when(c) for c in self.codes])
        return self._memo("codes", build)

    def first_error(self) -> Column:
        """The row's first failing code in declared order, or null."""
        def build():
            if not self.codes:
                return F.lit(None).cast("string")
            if self._sql():
                return F.expr("coalesce(" + ", ".join(self._whens()) + ")")
            return F.coalesce(*[self._when(c) for c in self.codes])
        return self._memo("first", build)

    def error_count(self) -> Column:
        """How many distinct codes the row fails."""
        def build():
            if not self.codes:
                return F.lit(0)
            if self._sql():
                return F.expr(" + ".join(f"CAST(`{_FLAG}{i}` AS INT)"
                                         for i in range(len(self.codes))))
            return sum((self.flag(c).cast("int") for c in self.codes[1:]),
                       self.flag(self.codes[0]).cast("int"))
        return self._memo("count", build)

    # Row outputs ----------------------------------------------------------
    def failures(self, ordered: bool = False) -> DataFrame:
        """One row per (row_id, error) failed; rows failing nothing are absent.
        ``ordered`` sorts by row (nulls last), which costs a range shuffle."""
        out = (self.flagged
               .select(F.col(self.row_id), F.explode(self.error_codes()).alias("error"))
               .where(F.col("error").isNotNull()))
        return out.orderBy(F.asc_nulls_last(self.row_id)) if ordered else out

    def annotated(self, first_only: bool = False, columns: list[str] | None = None) -> DataFrame:
        """The rows with their errors: one copy per error (null error if clean), or
        with ``first_only`` every row once with its first error."""
        cols = [F.col(c) for c in (columns or self.columns)]
        if first_only:
            return self.flagged.select(*cols, self.first_error().alias("error"))
        # A clean row explodes a single null; passes inside a failing row's
        # array are nulls and are filtered out.  Plain explode and a filter
        # stay inside whole-stage code generation.
        fails = self.any_failure()
        codes = F.when(fails, self.error_codes()).otherwise(
            F.array(F.lit(None).cast("string")))
        return (self.flagged.select(*cols, fails.alias("__fails"),
                                    F.explode(codes).alias("error"))
                .where(F.col("error").isNotNull() | ~F.col("__fails"))
                .drop("__fails"))

    def summary(self, first_only: bool = False, by: list[str] | None = None,
                group_rows: str | None = None, ordered: bool = False) -> DataFrame:
        """Failing rows per error (codes that never fail are absent).

        ``first_only`` counts each row under its first error only.  ``by``
        groups the counts; ``group_rows`` then also names a column holding
        all rows of the group.  Counting is one aggregation whose partial step
        runs before any shuffle, so a hot group costs no more than others.
        """
        by = by or []
        base, conds = self._code_conditions(first_only)
        aggs = [F.count_if(cond).alias(f"c{i}") for i, cond in enumerate(conds)]
        if group_rows:
            aggs.append(F.count(F.lit(1)).alias(group_rows))
        if not aggs:
            return self.flagged.sparkSession.createDataFrame(
                [], "error string, error_count bigint")
        grouped = base.groupBy(*by).agg(*aggs) if by else base.agg(*aggs)
        ids = list(by) + ([group_rows] if group_rows else [])
        if not self.codes:
            return grouped.select(*ids, F.lit(None).cast("string").alias("error"),
                                  F.lit(0).cast("bigint").alias("error_count")).limit(0)
        stacked = grouped.select(*ids, F.explode(F.array(*[
            F.struct(F.lit(c).alias("error"), F.col(f"c{i}").alias("error_count"))
            for i, c in enumerate(self.codes)])).alias("s"))
        out = stacked.select(*by, "s.error", "s.error_count",
                             *([group_rows] if group_rows else []))
        out = out.where(F.col("error_count") > 0)
        if ordered:  # by code, or by falling count for first-error counts
            keys = [F.desc("error_count"), F.asc("error")] if first_only else [F.asc("error")]
            out = out.orderBy(*[F.asc_nulls_last(b) for b in by], *keys)
        return out

    def _code_conditions(self, first_only: bool) -> tuple[DataFrame, list[Column]]:
        """The frame to aggregate and, per code, the condition counting a row
        under it (its flag, or being its first error, computed once per row)."""
        if not first_only:
            return self.flagged, [self.flag(c) for c in self.codes]
        base = self.flagged.withColumn("__first_error", self.first_error())
        return base, [F.col("__first_error") == F.lit(c) for c in self.codes]

    # Table outputs --------------------------------------------------------
    def _table_counts(self) -> DataFrame:
        """One row: total rows, failing rows and the failing rows of each table rule."""
        schema = self.flagged.schema
        aggs = [F.count(F.lit(1)).alias("total_rows"),
                F.count_if(self.any_failure()).alias("failed_rows")]
        for i, r in enumerate(self.table_rules):
            aggs.append(F.count_if(r.fails(schema)).alias(f"t{i}"))
        return self.flagged.agg(*aggs)

    def table_failures(self) -> DataFrame:
        """Findings with no row: table rules that fail, contract breaches and
        rules that could not be evaluated.  Columns: error, failing_rows, detail."""
        spark = self.flagged.sparkSession
        static = [(e, None, d) for e, d in self.schema_findings + self.unresolved]
        static_df = spark.createDataFrame(static, FINDINGS_SCHEMA)
        if not self.table_rules:
            return static_df
        counts = self._table_counts()
        rows = counts.select(F.explode(F.array(*[
            F.struct(F.lit(r.code).alias("error"), F.col(f"t{i}").alias("failing_rows"),
                     F.lit(None).cast("string").alias("detail"))
            for i, r in enumerate(self.table_rules)])).alias("s")).select("s.*")
        return rows.where(F.col("failing_rows") > 0).unionByName(static_df)

    def scorecard(self, first_only: bool = False) -> DataFrame:
        """One row from one aggregation: total_rows, failed_rows and
        distinct_errors: codes failing at least one row (or being at least one
        row's first code with ``first_only``) and findings about the table."""
        base, conds = self._code_conditions(first_only)
        aggs = [F.count(F.lit(1)).alias("total_rows"),
                F.count_if(self.any_failure()).alias("failed_rows")]
        conds += [r.fails(self.flagged.schema) for r in self.table_rules]
        aggs += [F.max(cond.cast("int")).alias(f"c{i}") for i, cond in enumerate(conds)]
        seen = sum((F.coalesce(F.col(f"c{i}"), F.lit(0)) for i in range(len(conds))), F.lit(len(self.schema_findings)))
        return base.agg(*aggs).select("total_rows", "failed_rows",
                                              seen.cast("bigint").alias("distinct_errors"))

    def verdict(self) -> DataFrame:
        """One row: passed, total_rows, failed_rows.  ``passed`` also needs no
        table-level finding."""
        counts = self._table_counts()
        ok = (F.col("failed_rows") == 0) & F.lit(not (self.schema_findings or self.unresolved))
        for i, _ in enumerate(self.table_rules):
            ok = ok & (F.col(f"t{i}") == 0)
        return counts.select(ok.alias("passed"), "total_rows", "failed_rows")


def _schema_findings(df: DataFrame, contract: StructType | None) -> tuple[list, list[str]]:
    """Contract breaches as (code, detail), and the contract columns present."""
    findings, present = [], []
    if contract is None:
        return findings, present
    have = {f.name: f.dataType for f in df.schema.fields}
    for f in contract.fields:
        if f.name not in have:
            findings.append((f"{f.name}_missing", f"column {f.name} is absent"))
            continue
        present.append(f.name)
        if have[f.name] != f.dataType:
            findings.append((f"{f.name}_wrong_type",
                             f"column {f.name} is {have[f.name].simpleString()}, "
                             f"expected {f.dataType.simpleString()}"))
    return findings, present


def validate(df: DataFrame, suite: Suite, nan_as_null: bool = True) -> ValidationResult:
    """Evaluate every rule of ``suite`` on every row of ``df``, lazily.

    A rule that does not resolve against the table (a missing column, a type
    error) is not run; it is reported by ``table_failures`` and fails the
    verdict.  With ``nan_as_null`` a NaN in a floating column counts as
    missing, for rules and the contract alike.
    """
    findings, present = _schema_findings(df, suite.contract)
    schema = df.schema
    # Rules read a column of another type as the declared one, where its values can be.
    declared = {f.name: f.dataType for f in (suite.contract or StructType()).fields
                if f.name in present and schema[f.name].dataType != f.dataType}
    contract_rules = []
    for name in present:
        def is_missing(schema, name=name):
            c = F.col(keep[name] if name in declared else name)
            t = df.schema[name].dataType
            floating = isinstance(t, (FloatType, DoubleType))
            return (c.isNull() | F.isnan(c)) if floating else c.isNull()
        contract_rules.append(Rule(f"{name}_null", is_missing, "forbid"))

    # Rules read NaN as null; the report keeps the original values.
    types = {f.name: f.dataType for f in schema.fields}
    floats = [n for n, t in types.items()
              if nan_as_null and isinstance(t, (FloatType, DoubleType))]
    keep = {c: f"__orig_{i}" for i, c in enumerate(dict.fromkeys([*floats, *declared]))}

    def read(c: str) -> Column:
        out = F.nanvl(F.col(c), F.lit(None).cast("double")).cast(types[c]) if c in floats else F.col(c)
        if c in declared:  # other kinds have a text form, which the declared type may read
            numbers = isinstance(types[c], NumericType) and isinstance(declared[c], NumericType)
            out = (out if numbers else out.cast("string")).try_cast(declared[c])
        return out.alias(c)

    view = df.select(*[read(c) if c in keep else F.col(c) for c in schema.names],
                     *[F.col(c).alias(a) for c, a in keep.items()])

    rules = list(suite.rules) + contract_rules
    seen = StructType([StructField(f.name, declared.get(f.name, f.dataType)) for f in schema.fields])
    conds = [r.fails(seen) for r in rules]

    def build(good: list[int]) -> tuple[DataFrame, list, list, list[str]]:
        row_rules = [(rules[i], conds[i]) for i in good if rules[i].scope == "row"]
        table_rules = [(rules[i], conds[i]) for i in good if rules[i].scope == "table"]
        codes = [c for c in suite.codes() if any(r.code == c for r, _ in row_rules)]
        flags = []
        for i, code in enumerate(codes):
            parts = [c for r, c in row_rules if r.code == code]
            f = parts[0]
            for p in parts[1:]:
                f = f | p
            flags.append(f.alias(_FLAG + str(i)))
        table_cols = [c.alias(f"__table_{i}") for i, (_, c) in enumerate(table_rules)]
        out = view.select(*[F.col(keep.get(c, c)).alias(c) for c in schema.names], *flags,
                          *table_cols)
        return out, row_rules, table_rules, codes

    unresolved = []
    try:  # one analysis for the whole suite; rule by rule only when it fails
        flagged, row_rules, table_rules, codes = build(list(range(len(rules))))
    except AnalysisException:
        good = []
        for i, r in enumerate(rules):
            try:
                view.select(conds[i]).schema
                good.append(i)
            except AnalysisException as e:
                unresolved.append((r.code, f"rule {r.code} cannot be evaluated: "
                                   + next(filter(str.strip, str(e).splitlines()), repr(e)).strip()))
        flagged, row_rules, table_rules, codes = build(good)
    # Table rules are re-expressed over their precomputed flag columns.
    table_rules = [Rule(r.code, F.col(f"__table_{i}"), "forbid", "table", r.message)
                   for i, (r, _) in enumerate(table_rules)]
    return ValidationResult(df, flagged, suite, codes, table_rules, findings, unresolved)


def combine(summaries: dict[str, DataFrame]) -> DataFrame:
    """Stack summaries of several datasets under a literal ``dataset`` column."""
    out = None
    for name, df in summaries.items():
        part = df.select(F.lit(name).alias("dataset"), *df.columns)
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("no summaries to combine")
    return out


def assess(tables: dict[str, tuple[DataFrame, Suite]],
           first_only: bool | dict[str, bool] = False) -> DataFrame:
    """Validate several tables with their suites and combine their summaries
    (dataset, error, error_count); ``first_only`` may differ per dataset."""
    parts = {}
    for name, (df, suite) in tables.items():
        fo = first_only.get(name, False) if isinstance(first_only, dict) else first_only
        parts[name] = validate(df, suite).summary(first_only=fo)
    return combine(parts)
