"""Requests asking a language model to interpret failure counts, and their
batch execution.

A request holds only dataset names, error codes and counts, never row
values.  ``interpret`` sends the requests through a caller-supplied
``complete`` function inside Spark tasks and keeps the answers, so neither a
recomputation of the result nor a restart repeats a (possibly paid) call.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.plans import payroll, sport_events, trial_balance
from tablecheck.plans.combined import COMBINED_SUMMARY_SQL, combined_summary
from tablecheck.session import ensure_checkpoint_dir, work_dir
from tablecheck.sources.commits import commit, committed, read_committed

# Sampling settings of the request, as the assessments have always sent them.
TEMPERATURE = 0.2
TOP_P = 0.2
MAX_TOKENS = 2048

SYSTEM_PROMPT = "You are a data-quality analyst who explains validation results to data owners."
USER_PROMPT = ("{subject}\n"
               "Each line below is an error code and the number of failing rows:\n"
               "{summary_text}\n"
               "Explain the most important issues, their likely causes and what to fix first.")


def requests_from(summary: DataFrame, by: tuple[str, ...] = ("dataset",)) -> DataFrame:
    """One request per dataset: lines '<error>: <error_count>' sorted by error,
    joined with newlines, and the sampling settings."""
    line = F.struct(F.col("error"), F.concat_ws(": ", "error", F.col("error_count")
                                               .cast("string")).alias("line"))
    per = summary.groupBy(*by).agg(F.array_sort(F.collect_list(line)).alias("lines"))
    return per.select(
        *by,
        F.array_join(F.transform("lines", lambda x: x["line"]), "\n").alias("summary_text"),
        F.lit(TEMPERATURE).cast("double").alias("temperature"),
        F.lit(TOP_P).cast("double").alias("top_p"),
        F.lit(MAX_TOKENS).cast("int").alias("max_tokens"))


def insight_requests(spark: SparkSession, tables_dir: str,
                     report_dir: str | None = None) -> DataFrame:
    """Run the five suites and turn their combined summary into one request per dataset."""
    return requests_from(combined_summary(spark, tables_dir, report_dir))


SETTINGS = ["summary_text", "temperature", "top_p", "max_tokens"]


def chat_request(row: dict, model: str | None = None) -> dict:
    """The chat request for one row of ``requests_from``."""
    subject = "\n".join(f"{k.replace('_', ' ').capitalize()}: {'(none)' if v is None else v}"
                        for k, v in row.items() if k not in SETTINGS)
    req = {"messages": [
        {"role": "system", "content": SYSTEM_PROMPT},
        {"role": "user", "content": USER_PROMPT.format(subject=subject, summary_text=row["summary_text"])}],
        "temperature": row["temperature"], "top_p": row["top_p"],
        "max_tokens": int(row["max_tokens"]), "stream": False}
    if model:
        req["model"] = model
    return req


ANSWERS = "request string, insight string, call_error string"


def interpret(requests: DataFrame, complete: Callable[[dict], str], output_path: str,
              model: str | None = None, parallelism: int = 4, calls_per_write: int = 200) -> DataFrame:
    """Send every request to ``complete`` and return it with ``insight``, the
    text of the answer, or ``call_error``, the error of the call.

    Requests have the columns of ``requests_from``, with any keys.  Answers are
    kept in ``output_path``, so many at a time as ``calls_per_write`` says: another
    run with that path asks only what has no answer yet, which includes failed
    calls.  ``parallelism`` caps the concurrent calls.
    """
    spark = requests.sparkSession
    ensure_checkpoint_dir(spark)
    asked = requests.withColumn("request", F.sha2(F.to_json(F.struct(*requests.columns, F.lit(model).cast("string").alias("to"))), 256))
    asked = asked.checkpoint()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.astype(object).where(pdf.notna(), None).to_dict("records"):
                request, text, err = row.pop("request"), None, None
                try:
                    text = complete(chat_request(row, model))
                except Exception as e:  # a failed call is data, not a job failure
                    err = f"{type(e).__name__}: {e}"
                if text is None and err is None:
                    err = "the model returned no text"
                out.append((request, text, err))
            yield pd.DataFrame(out, columns=["request", "insight", "call_error"])

    known = read_committed(spark, output_path, ANSWERS).where("call_error is null")
    open_ = asked.join(known, "request", "left_anti").checkpoint()
    writes = -(-open_.count() // calls_per_write)
    share = F.pmod(F.xxhash64("request"), F.lit(max(writes, 1)))
    first = max(committed(spark, output_path), default=-1) + 1
    for i in range(writes):
        commit(open_.where(share == i).repartition(parallelism, "request").mapInPandas(run, ANSWERS), output_path, first + i)
    answers = read_committed(spark, output_path, ANSWERS)
    # A request that failed and was asked again has several answers.
    answers = answers.groupBy("request").agg(F.max("insight").alias("insight"), F.max("call_error").alias("call_error"))
    return asked.join(answers, "request").select(
        *[c for c in requests.columns if c not in SETTINGS[1:]], "insight",
        F.when(F.col("insight").isNull(), F.col("call_error")).alias("call_error"))


def insight_batch(spark: SparkSession, tables_dir: str, complete: Callable[[dict], str],
                  report_dir: str | None = None, output_path: str | None = None) -> DataFrame:
    """Interpret every dataset's failure counts with ``complete``."""
    return interpret(insight_requests(spark, tables_dir, report_dir), complete,
                     output_path or work_dir(spark, "insights")).drop("summary_text")


def owner_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One request per owner of failing rows: sport category, company code or
    employer, a missing owner included."""
    owners = {"sport_events": (sport_events.sport_events_summary_by_category, "event_category"),
              "trial_balance": (trial_balance.trial_balance_summary_by_company, "company_code"),
              "payroll": (payroll.payroll_summary_by_company, "company_description")}
    out = None
    for dataset, (summary, owner) in owners.items():
        part = summary(spark, tables_dir).select(
            F.lit(dataset).alias("dataset"), F.col(owner).cast("string").alias("owner"), "error", "error_count")
        out = part if out is None else out.unionByName(part)
    return requests_from(out, ("dataset", "owner"))


def insights_by_owner(spark: SparkSession, tables_dir: str, complete: Callable[[dict], str],
                      output_path: str | None = None) -> DataFrame:
    """Interpret each owner's own failure counts with ``complete``."""
    return interpret(owner_requests(spark, tables_dir), complete, output_path or work_dir(spark, "owner_insights"))


# Expected-result SQL (DuckDB) for the requests.
INSIGHT_REQUESTS_SQL = f"""
SELECT dataset, string_agg(error || ': ' || CAST(error_count AS VARCHAR), chr(10) ORDER BY error)
         AS summary_text,
       CAST(0.2 AS DOUBLE) AS temperature, CAST(0.2 AS DOUBLE) AS top_p,
       CAST(2048 AS INTEGER) AS max_tokens
FROM ({COMBINED_SUMMARY_SQL}) GROUP BY dataset
"""
