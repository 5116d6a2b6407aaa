"""Rules and suites.

A rule is a Boolean Spark expression over a table's columns and a mode that
says how it fails:

* ``require(p)``: a row fails when ``p`` is false **or null**;
* ``forbid(p)``: a row fails when ``p`` is true; null passes.

Spark's logic is three-valued, so the mode is what decides the fate of rows
with missing operands.  A predicate may also be a function of the table's
schema (for rules whose form depends on column types).  Rules with the same
code are OR-ed and count once per row.  A rule with ``scope='table'`` gives
one finding for the whole table instead of failing rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FloatType, DoubleType, StructType

from tablecheck.functions import columns as fn

Predicate = Column | Callable[[StructType], Column]


@dataclass(frozen=True)
class Rule:
    code: str
    predicate: Predicate
    mode: str = "require"
    scope: str = "row"
    message: str | None = None

    def __post_init__(self):
        if self.mode not in ("require", "forbid"):
            raise ValueError(f"mode must be 'require' or 'forbid', not {self.mode!r}")
        if self.scope not in ("row", "table"):
            raise ValueError(f"scope must be 'row' or 'table', not {self.scope!r}")

    def condition(self, schema: StructType) -> Column:
        """The Boolean expression, resolved for a table with this schema."""
        p = self.predicate
        return p(schema) if callable(p) and not isinstance(p, Column) else p

    def fails(self, schema: StructType) -> Column:
        """True exactly when a row fails this rule (never null)."""
        p = F.coalesce(self.condition(schema), F.lit(False))
        return ~p if self.mode == "require" else p


@dataclass(frozen=True)
class Suite:
    """An ordered set of rules, with an optional typed column contract.

    The contract's columns must be present with exactly the declared type; each
    null (or NaN) value in them fails code ``<column>_null``.  Extra columns are
    accepted.  Contract codes come after the rules' codes.
    """

    name: str
    rules: tuple[Rule, ...]
    contract: StructType | None = None
    row_id: str = "row_id"

    def codes(self) -> list[str]:
        """Row-level error codes in declared order."""
        out: list[str] = []
        for r in self.rules:
            if r.scope == "row" and r.code not in out:
                out.append(r.code)
        for f in self.contract.fields if self.contract else ():
            c = f"{f.name}_null"
            if c not in out:
                out.append(c)
        return out


def require(p: Predicate, code: str, message: str | None = None) -> Rule:
    """A rule that fails rows where ``p`` is false or null."""
    return Rule(code, p, "require", "row", message)


def forbid(p: Predicate, code: str, message: str | None = None) -> Rule:
    """A rule that fails rows where ``p`` is true."""
    return Rule(code, p, "forbid", "row", message)


def _is_float(t: DataType) -> bool:
    return isinstance(t, (FloatType, DoubleType))


def value(name: str) -> Callable[[StructType], Column]:
    """A column with NaN read as null when it is floating point."""
    def build(schema: StructType) -> Column:
        c = F.col(name)
        if name in schema.names and _is_float(schema[name].dataType):
            return fn.nan_to_null(c)
        return c
    return build


# Rule builders.  Each returns a Rule; ``code`` names the error it reports.

def not_sentinel(col: str, code: str | None = None, sentinel: str = fn.SENTINEL) -> Rule:
    """Fails when the value's text is exactly the sentinel; null passes."""
    return forbid(fn.is_sentinel(col, sentinel), code or f"{col}_missing")


def not_null(col: str, code: str | None = None) -> Rule:
    """Fails when the value is null (or NaN in a floating column); empty text passes."""
    return forbid(lambda s: value(col)(s).isNull(), code or f"{col}_null")


def column_complete(col: str, code: str | None = None) -> Rule:
    """One finding for the table when any value is null."""
    return Rule(code or f"{col}_has_nulls", lambda s: value(col)(s).isNull(), "forbid", "table")


def not_all_missing(cols: Sequence[str], code: str, sentinel: str | None = None) -> Rule:
    """Fails when every listed column is null, or (with a sentinel) every one is the sentinel."""
    if sentinel is None:
        return forbid(lambda s: _all([value(c)(s).isNull() for c in cols]), code)
    return forbid(_all([fn.is_sentinel(c, sentinel) for c in cols]), code)


def at_least(col: str, bound, code: str) -> Rule:
    """Fails when the value is below the inclusive bound, or null."""
    return require(lambda s: value(col)(s) >= F.lit(bound), code)


def equals(col: str, expected, code: str) -> Rule:
    """Fails when the value differs from the constant, or is null."""
    return require(lambda s: value(col)(s) == F.lit(expected), code)


def forbid_when(condition: Predicate, bad: Predicate, code: str) -> Rule:
    """Fails rows that meet the condition and have the forbidden property."""
    def build(schema: StructType) -> Column:
        return _resolve(condition, schema) & _resolve(bad, schema)
    return forbid(build, code)


def reconciles(total: str, parts: Sequence[str], code: str, tolerance: float = 0.0) -> Rule:
    """Fails when the total differs from its parts added left to right, or any is null."""
    def build(schema: StructType) -> Column:
        s = fn.row_total([value(p)(schema) for p in parts])
        t = value(total)(schema)
        return s == t if tolerance == 0 else F.abs(s - t) <= F.lit(tolerance)
    return require(build, code)


def nonzero_total(cols: Sequence[str], code: str) -> Rule:
    """Fails when the text cells, read as numbers, sum to zero; unreadable cells pass."""
    return forbid(fn.row_total([fn.decimal_text(c) for c in cols]) == F.lit(0.0), code)


def matches(col: str, code: str, pattern: str = fn.ISO_DATE_PATTERN) -> Rule:
    """Fails when the value's text does not match the pattern from its start, or is null.

    Dates pass; a timestamp passes only at midnight (it is then read as its date).
    """
    def build(schema: StructType) -> Column:
        c = F.col(col)
        t = schema[col].dataType.typeName() if col in schema.names else "string"
        if t in ("timestamp", "timestamp_ntz"):
            c = F.when(F.to_date(c).cast(schema[col].dataType) == c, F.to_date(c).cast("string"))
        return F.regexp_like(fn.as_text(c), F.lit(pattern))
    return require(build, code)


def payment_terms(delay: str, term: str, code: str, flag_when: str = "equal") -> Rule:
    """Compares a delay with its term.  ``flag_when``: 'equal', 'different' or 'late'.

    A null delay or term passes.
    """
    ops = {"equal": lambda d, t: d == t, "different": lambda d, t: d != t,
           "late": lambda d, t: d > t}
    if flag_when not in ops:
        raise ValueError(f"flag_when must be one of {sorted(ops)}")
    return forbid(ops[flag_when](F.col(delay), F.col(term)), code)


def column_contract(*fields: tuple[str, str]) -> StructType:
    """A typed column contract from (name, type) pairs, e.g. ("company_code", "bigint").
    Type names are parsed by the active Spark session."""
    return StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in fields))


def covers(outer_start: Column, outer_end: Column, inner_start: Column, inner_end: Column,
           code: str) -> Rule:
    """Fails unless the outer interval contains the inner one (bounds inclusive); nulls fail."""
    return require((outer_start <= inner_start) & (outer_end >= inner_end), code)


def _resolve(p: Predicate, schema: StructType) -> Column:
    return p(schema) if callable(p) and not isinstance(p, Column) else p


def _all(cs: list[Column]) -> Column:
    out = cs[0]
    for c in cs[1:]:
        out = out & c
    return out
