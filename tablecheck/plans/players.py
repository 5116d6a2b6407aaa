"""Players: contract coverage of the events of their category, and
completeness of player records.

Pairs: players and events whose join key is exactly the sentinel are dropped
(nulls stay); each player is paired with every event of the same category,
null matching null, and an unmatched player keeps one pair with no event;
pairs whose signing date is the sentinel are then dropped.  A pair fails
unless the contract (dates read from text) starts on or before the event and
ends on or after it; unreadable or missing dates fail, so unmatched players
fail.  Every player row is also checked for fields recorded as not provided.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablecheck.functions import columns as fn
from tablecheck.operators.prepare import drop_sentinel, duplicate_keys, lookup
from tablecheck.operators.validation import ValidationResult, validate
from tablecheck.plans import sport_events
from tablecheck.plans.common import (combine_rows, load, report_path, with_dataset,
                                     write_and_count)
from tablecheck.rules import Suite, covers, not_sentinel

FIELDS = [
    "player_event_category_id", "player_gender", "player_nationality", "player_emirates_id",
    "player_residence", "player_dob", "player_age", "player_classification_ar",
    "player_classification_en", "player_sport_ar", "player_sport_en", "player_team",
    "player_height_cm", "player_weight_kg", "player_bmi", "player_social_status",
    "player_position", "player_contract_signing_date", "player_contract_end_date",
    "player_contract_duration_in_years", "player_in_national_squad", "player_notes_ar",
    "player_notes_en",
]

SCHEMA = StructType([StructField("row_id", LongType(), False)]
                    + [StructField(c, StringType()) for c in FIELDS])

PAIR_COLUMNS = ["player_row_id", "event_row_id", "player_event_category_id",
                "event_category_id", "player_contract_signing_date", "player_contract_end_date",
                "event_start_date", "event_end_date"]

COVERAGE_CODE = "contract_does_not_cover_event"


def player_suite(sentinel: str = fn.SENTINEL) -> Suite:
    return Suite("players", tuple(not_sentinel(c, sentinel=sentinel) for c in FIELDS))


def coverage_suite() -> Suite:
    return Suite("player_events", (covers(
        fn.timestamp_text("player_contract_signing_date"),
        fn.timestamp_text("player_contract_end_date"),
        F.col("event_start_date"), F.col("event_end_date"), COVERAGE_CODE),),
        row_id="player_row_id")


def pair(players: DataFrame, events: DataFrame, sentinel: str = fn.SENTINEL) -> DataFrame:
    """Player-event pairs (see the module's description)."""
    p = drop_sentinel(players, "player_event_category_id", sentinel).select(
        F.col("row_id").alias("player_row_id"), "player_event_category_id",
        "player_contract_signing_date", "player_contract_end_date")
    e = drop_sentinel(events, "event_category_id", sentinel).select(
        F.col("row_id").alias("event_row_id"), "event_category_id", "event_start_date",
        "event_end_date")
    pairs = lookup(p, e, "player_event_category_id", "event_category_id", "left")
    return drop_sentinel(pairs, "player_contract_signing_date", sentinel).select(*PAIR_COLUMNS)


def _players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "players", SCHEMA)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "sport_events", sport_events.SCHEMA)


def pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pair(_players(spark, tables_dir), _events(spark, tables_dir))


def coverage(spark: SparkSession, tables_dir: str) -> ValidationResult:
    return validate(pairs(spark, tables_dir), coverage_suite())


_CONTRACT = ["player_event_category_id", "player_contract_signing_date", "player_contract_end_date"]


def _contract_coverage(players: DataFrame, events: DataFrame) -> DataFrame:
    """Per distinct contract of players who can be paired: ``players`` that have
    it, ``pairs`` and ``uncovered`` pairs of each, and whether events ``matched``.

    Players with equal contract dates and events with equal dates are counted
    first.  Dates repeat, so even in a category with very many players and
    events few combinations are compared, not every pair."""
    contracts = players.groupBy(*_CONTRACT).agg(F.count(F.lit(1)).alias("players"))
    dates = (drop_sentinel(events, "event_category_id")
             .groupBy("event_category_id", "event_start_date", "event_end_date").agg(F.count(F.lit(1)).alias("events")))
    res = validate(lookup(contracts, dates, "player_event_category_id", "event_category_id", "left"), coverage_suite())
    pairs = F.coalesce("events", F.lit(1))
    return res.flagged.groupBy(*_CONTRACT, "players").agg(
        F.sum(pairs).alias("pairs"),
        F.coalesce(F.sum(F.when(res.any_failure(), pairs)), F.lit(0)).alias("uncovered"),
        (F.count("events") > 0).alias("matched"))


def _paired_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    players = drop_sentinel(_players(spark, tables_dir), "player_event_category_id")
    return drop_sentinel(players, "player_contract_signing_date")


def coverage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: all pairs (total_rows) and those that fail (failed_rows)."""
    contracts = _contract_coverage(_paired_players(spark, tables_dir), _events(spark, tables_dir))
    return contracts.agg(*[F.coalesce(F.sum(F.col("players") * F.col(c)), F.lit(0)).alias(name)
                           for c, name in (("pairs", "total_rows"), ("uncovered", "failed_rows"))])


def player_checks(spark: SparkSession, tables_dir: str) -> ValidationResult:
    return validate(_players(spark, tables_dir), player_suite())


def players_event_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player with every event of their category (unmatched players kept)."""
    return pairs(spark, tables_dir)


def players_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join keys repeated on either side, with their matches on the other side."""
    p = drop_sentinel(_players(spark, tables_dir), "player_event_category_id")
    e = drop_sentinel(_events(spark, tables_dir), "event_category_id")
    return duplicate_keys(p, e, "player_event_category_id", "event_category_id",
                          "players", "sport_events")


def players_contract_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair, whether the contract spans the event."""
    res = coverage(spark, tables_dir)
    return res.flagged.select("player_row_id", "event_row_id",
                              (~res.any_failure()).alias("covered"))


def players_contract_coverage_by_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per paired player: pairs, uncovered pairs, and whether any event matched."""
    players = _paired_players(spark, tables_dir)
    contracts = _contract_coverage(players, _events(spark, tables_dir)).withColumnsRenamed({c: f"of_{c}" for c in _CONTRACT})
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in _CONTRACT])
    return players.join(contracts, same).select(F.col("row_id").alias("player_row_id"), "pairs", "uncovered", "matched")


def players_pairs_annotated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair with its coverage error, or null."""
    return coverage(spark, tables_dir).annotated(columns=PAIR_COLUMNS)


def players_sentinel_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player row with every field recorded as not provided."""
    return player_checks(spark, tables_dir).failures()


def players_annotated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player row once per missing field, or once with a null error."""
    return player_checks(spark, tables_dir).annotated()


def players_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line over pairs and player records."""
    pv = coverage_counts(spark, tables_dir).select(
        F.col("total_rows").alias("total_pairs"), F.col("failed_rows").alias("failed_pairs"))
    rv = player_checks(spark, tables_dir).verdict().select(
        F.col("total_rows").alias("total_players"), F.col("failed_rows").alias("failed_players"))
    line = combine_rows(pv, rv)
    return line.select(((F.col("failed_pairs") == 0) & (F.col("failed_players") == 0))
                       .alias("passed"), "total_pairs", "failed_pairs", "total_players",
                       "failed_players")


def players_assessment(spark: SparkSession, tables_dir: str,
                       report_dir: str | None = None) -> DataFrame:
    """Check coverage of pairs and completeness of players, write both
    annotated reports (replacing the previous ones) and return both summaries
    combined, datasets 'player_events' and 'players'."""
    cov, pl = coverage(spark, tables_dir), player_checks(spark, tables_dir)
    pair_counts = write_and_count(spark, cov, report_path(spark, report_dir, "player_events"),
                                  columns=PAIR_COLUMNS)
    player_counts = write_and_count(spark, pl, report_path(spark, report_dir, "players"))
    return with_dataset(pair_counts, "player_events").unionByName(
        with_dataset(player_counts, "players"))


# Expected-result SQL (DuckDB) over views named players and sport_events.
_TS = ("CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}"
       "([ T][0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,6}})?)?)?') "
       "THEN TRY_CAST(trim({c}) AS TIMESTAMP) END")

PLAYERS_EVENT_PAIRS_SQL = """
WITH p AS (SELECT * FROM players WHERE player_event_category_id IS DISTINCT FROM 'DNP'),
e AS (SELECT * FROM sport_events WHERE event_category_id IS DISTINCT FROM 'DNP')
SELECT p.row_id AS player_row_id, e.row_id AS event_row_id, p.player_event_category_id,
       e.event_category_id, p.player_contract_signing_date, p.player_contract_end_date,
       e.event_start_date, e.event_end_date
FROM p LEFT JOIN e ON p.player_event_category_id IS NOT DISTINCT FROM e.event_category_id
WHERE p.player_contract_signing_date IS DISTINCT FROM 'DNP'
"""

_COVERED = (f"coalesce({_TS.format(c='player_contract_signing_date')} <= event_start_date AND "
            f"{_TS.format(c='player_contract_end_date')} >= event_end_date, false)")

PLAYERS_CONTRACT_COVERAGE_SQL = f"""
SELECT player_row_id, event_row_id, {_COVERED} AS covered FROM ({PLAYERS_EVENT_PAIRS_SQL})
"""

PLAYERS_PAIRS_ANNOTATED_SQL = f"""
SELECT *, CASE WHEN NOT {_COVERED} THEN '{COVERAGE_CODE}' END AS error
FROM ({PLAYERS_EVENT_PAIRS_SQL})
"""

PLAYERS_CONTRACT_COVERAGE_BY_PLAYER_SQL = f"""
SELECT player_row_id, count(*) AS pairs, count(*) FILTER (WHERE NOT covered) AS uncovered,
       count(event_row_id) > 0 AS matched
FROM (SELECT player_row_id, event_row_id, {_COVERED} AS covered FROM ({PLAYERS_EVENT_PAIRS_SQL}))
GROUP BY player_row_id
"""

PLAYERS_SENTINEL_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT row_id, '{c}_missing' AS error FROM players WHERE {c} = 'DNP'" for c in FIELDS)

PLAYERS_ANNOTATED_SQL = f"""
SELECT p.*, f.error FROM players p LEFT JOIN ({PLAYERS_SENTINEL_FAILURES_SQL}) f
ON p.row_id = f.row_id
"""

PLAYERS_SUMMARY_SQL = f"""
SELECT 'player_events' AS dataset, '{COVERAGE_CODE}' AS error, count(*) AS error_count
FROM ({PLAYERS_CONTRACT_COVERAGE_SQL}) WHERE NOT covered HAVING count(*) > 0
UNION ALL
SELECT 'players', error, count(*) FROM ({PLAYERS_SENTINEL_FAILURES_SQL}) GROUP BY error
"""

PLAYERS_VERDICT_SQL = f"""
WITH c AS (SELECT count(*) AS total_pairs, count(*) FILTER (WHERE NOT covered) AS failed_pairs
           FROM ({PLAYERS_CONTRACT_COVERAGE_SQL})),
r AS (SELECT count(*) AS total_players,
             count(*) FILTER (WHERE {' OR '.join(f"coalesce({c} = 'DNP', false)" for c in FIELDS)})
               AS failed_players FROM players)
SELECT failed_pairs = 0 AND failed_players = 0 AS passed, total_pairs, failed_pairs,
       total_players, failed_players FROM c, r
"""

PLAYERS_DUPLICATE_KEYS_SQL = """
WITH p AS (SELECT player_event_category_id AS k, count(*) AS n FROM players
           WHERE player_event_category_id IS DISTINCT FROM 'DNP' GROUP BY 1),
e AS (SELECT event_category_id AS k, count(*) AS n FROM sport_events
      WHERE event_category_id IS DISTINCT FROM 'DNP' GROUP BY 1)
SELECT 'players' AS side, p.k AS key_value, p.n AS row_count, coalesce(e.n, 0) AS matches
FROM p LEFT JOIN e ON p.k IS NOT DISTINCT FROM e.k WHERE p.n >= 2
UNION ALL
SELECT 'sport_events', e.k, e.n, coalesce(p.n, 0)
FROM e LEFT JOIN p ON p.k IS NOT DISTINCT FROM e.k WHERE e.n >= 2
"""


# Player fields holding dates and numbers as text.
DATE_FIELDS = ["player_dob", "player_contract_signing_date", "player_contract_end_date"]
NUMBER_FIELDS = ["player_age", "player_height_cm", "player_weight_kg", "player_bmi",
                 "player_contract_duration_in_years"]
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def players_field_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player row, whether each date field is a real year-month-day date
    and each number field a plain decimal number.  Null when the field is
    missing or recorded as not provided; false for other spellings ('/'
    forms, Arabic-Indic digits, impossible dates, words)."""
    df = _players(spark, tables_dir)

    def provided(c):
        return F.col(c).isNotNull() & ~fn.is_sentinel(c)

    def date_ok(c):
        t = fn.trim_ws(c)
        return F.when(provided(c), F.coalesce(
            F.when(F.regexp_like(t, F.lit(ISO_DAY)), t.try_cast("date").isNotNull()),
            F.lit(False)))

    def number_ok(c):
        return F.when(provided(c), fn.decimal_text(c).isNotNull())

    return df.select("row_id", *[date_ok(c).alias(f"{c}_ok") for c in DATE_FIELDS],
                     *[number_ok(c).alias(f"{c}_ok") for c in NUMBER_FIELDS])


_W = "'^[\\t\\n\\x0B\\f\\r ]+|[\\t\\n\\x0B\\f\\r ]+$'"
PLAYERS_FIELD_FORMATS_SQL = "SELECT row_id, " + ", ".join(
    [f"CASE WHEN {c} IS NULL OR {c} = 'DNP' THEN NULL ELSE coalesce("
     f"regexp_full_match(regexp_replace({c}, {_W}, '', 'g'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
     f"AND TRY_CAST(regexp_replace({c}, {_W}, '', 'g') AS DATE) IS NOT NULL, false) END AS {c}_ok"
     for c in DATE_FIELDS]
    + [f"CASE WHEN {c} IS NULL OR {c} = 'DNP' THEN NULL ELSE "
       f"regexp_full_match(regexp_replace({c}, {_W}, '', 'g'), "
       f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') END AS {c}_ok"
       for c in NUMBER_FIELDS]) + " FROM players"


def sport_events_orphan_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event categories that no player refers to and player categories without
    an event, with their rows: what stays unmatched between the two tables.
    Null matches null; keys recorded as not provided are left out."""
    sides = {"sport_events": "event_category_id", "players": "player_event_category_id"}
    events, players = (drop_sentinel(load(spark, tables_dir, t).select(F.col(k).alias("category_id")), "category_id")
                       .withColumn("side", F.lit(t)) for t, k in sides.items())
    return (events.union(players).groupBy("category_id")
            .agg(F.min("side").alias("side"), F.max("side").alias("other"), F.count(F.lit(1)).alias("row_count"))
            .where("side = other").select("side", "category_id", "row_count"))


SPORT_EVENTS_ORPHAN_CATEGORIES_SQL = """
WITH e AS (SELECT event_category_id AS k FROM sport_events WHERE event_category_id IS DISTINCT FROM 'DNP'),
     p AS (SELECT player_event_category_id AS k FROM players WHERE player_event_category_id IS DISTINCT FROM 'DNP')
SELECT 'sport_events' AS side, k AS category_id, count(*) AS row_count FROM e
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.k IS NOT DISTINCT FROM e.k) GROUP BY k
UNION ALL
SELECT 'players', k, count(*) FROM p
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.k IS NOT DISTINCT FROM p.k) GROUP BY k
"""
