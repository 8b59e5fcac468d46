"""Data-quality suites: configurable checks evaluated in one scan, a check log,
and a gate that stops a run on failures.

Every check of a suite becomes one or more aggregate expressions, and all of
them run in a single ``agg`` over the table: one pass over the data however
many columns and rules a suite has. Only that one aggregate row reaches the
Spark driver, where it is turned into check results (one row per check:
``check_name, status, message, metric_value, threshold``).

Free-form SQL checks (``sql_text``) cost one extra query each, over a
temporary view named after the table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

PASS, WARNING, FAIL = "PASS", "WARNING", "FAIL"

RESULT_SCHEMA = StructType([
    StructField("check_name", StringType()),
    StructField("status", StringType()),
    StructField("message", StringType()),
    StructField("metric_value", DoubleType()),
    StructField("threshold", DoubleType()),
])

FRESHNESS_CANDIDATES = ("extracted_at", "created_at", "updated_at", "last_updated")
NULL_EXEMPT = ("id", "created_at", "updated_at", "extracted_at")


class QualityGateError(RuntimeError):
    """Raised when a suite has FAIL results (after they were saved)."""


@dataclass(frozen=True)
class Rule:
    """A boolean rule. ``kind`` 'business': true passes, false or NULL fails.
    ``kind`` 'sql': true passes, false fails, a number passes above 0, NULL warns."""
    name: str
    kind: str
    expr: Callable[[dt.datetime], Column] | None = None  # aggregate over the table
    sql_text: str | None = None  # or a SQL query returning one value


@dataclass(frozen=True)
class Distribution:
    name: str
    column: str
    max_cv: float = 2.0


@dataclass(frozen=True)
class Range:
    name: str
    column: str
    min_value: float | None = None
    max_value: float | None = None


@dataclass(frozen=True)
class Suite:
    table_name: str
    min_records: int = 1
    max_null_fraction: float = 0.1
    freshness_hours: float = 25.0
    rules: tuple[Rule, ...] = ()
    ranges: tuple[Range, ...] = ()
    distributions: tuple[Distribution, ...] = ()
    null_exempt: tuple[str, ...] = NULL_EXEMPT
    fail_on_empty: bool = True


def _midnight(as_of: dt.datetime) -> Column:
    return F.lit(dt.datetime.combine(as_of.date(), dt.time())).cast("timestamp_ntz")


def _as_of(as_of: dt.datetime) -> Column:
    return F.lit(as_of).cast("timestamp_ntz")


def flagged_since_midnight(minimum: int) -> Callable[[dt.datetime], Column]:
    def expr(as_of: dt.datetime) -> Column:
        recent = F.col("ai_related") & (F.col("extracted_at") >= _midnight(as_of)) & (
            F.col("extracted_at") <= _as_of(as_of))
        return F.count_if(F.coalesce(recent, F.lit(False))) >= minimum
    return expr


def none_where(cond: Callable[[dt.datetime], Column]) -> Callable[[dt.datetime], Column]:
    """Rule: no row meets ``cond`` (built at evaluation time, given the clock)."""
    def expr(as_of: dt.datetime) -> Column:
        c = cond(as_of)
        return F.count_if(F.coalesce(c, F.lit(False))) == 0
    return expr


# -- the four suites of the daily run --------------------------------------

POSTS_SUITE = Suite(
    "reddit_posts", min_records=5, max_null_fraction=0.15,
    rules=(
        Rule("ai_posts_minimum", "business", flagged_since_midnight(2)),
        Rule("sentiment_range_check", "business",
             none_where(lambda _: (F.col("sentiment_score") < -1) | (F.col("sentiment_score") > 1))),
        Rule("reasonable_comment_ratio", "sql", lambda as_of: F.avg(
            F.when(F.col("score") > 0, F.col("num_comments").cast("double") / F.col("score"))) < 5),
    ),
    distributions=(Distribution("score_distribution", "score", 5.0),),
)

REPOS_SUITE = Suite(
    "github_repos", min_records=5, max_null_fraction=0.30,
    rules=(
        Rule("ai_repos_minimum", "business", flagged_since_midnight(2)),
        Rule("stars_non_negative", "business", none_where(lambda _: F.col("stars") < 0)),
        Rule("no_future_repos", "sql", none_where(lambda as_of: F.col("created_at") > _as_of(as_of))),
    ),
    distributions=(Distribution("stars_distribution", "stars", 8.0),),
)

COINS_SUITE = Suite(
    "crypto_data", min_records=20, max_null_fraction=0.10,
    rules=(
        Rule("prices_positive", "business", none_where(lambda _: F.col("current_price") <= 0)),
        Rule("reasonable_price_changes", "sql", none_where(lambda _: F.abs(F.col("price_change_24h")) > 1000)),
    ),
    distributions=(Distribution("price_distribution", "current_price", 15.0),),
)

SUMMARY_SUITE = Suite(
    "correlation_analysis", min_records=1, max_null_fraction=0.0,
    rules=(
        Rule("correlation_values_valid", "business", none_where(lambda _: (
            (F.col("reddit_github_correlation") < -1) | (F.col("reddit_github_correlation") > 1)
            | (F.col("reddit_crypto_correlation") < -1) | (F.col("reddit_crypto_correlation") > 1)
            | (F.col("github_crypto_correlation") < -1) | (F.col("github_crypto_correlation") > 1)))),
    ),
)


# -- evaluation -------------------------------------------------------------

def _num(v) -> float | None:
    if v is None:
        return None
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    if isinstance(v, (int, float, Decimal)):
        return float(v)
    return None


def _aggregates(df: DataFrame, suite: Suite, as_of: dt.datetime) -> tuple[dict[str, list[Column]], dict]:
    """The aggregates that each check needs, by a name for the check."""
    null_cols = [c for c in df.columns if c not in suite.null_exempt]
    fresh = [c for c in FRESHNESS_CANDIDATES if c in df.columns]
    aggs = {"table": [F.count(F.lit(1)).alias("rows")]}
    aggs["table"] += [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(null_cols)]
    aggs["table"] += [F.max(F.col(c)).alias(f"f{i}") for i, c in enumerate(fresh)]
    for i, r in enumerate(suite.rules):
        if r.expr is not None:
            aggs[f"rule{i}"] = [r.expr(as_of).alias(f"r{i}")]
    for i, rg in enumerate(suite.ranges):
        x = F.col(rg.column).cast("double")
        outside = F.lit(False)
        if rg.min_value is not None:
            outside = outside | (x < rg.min_value)
        if rg.max_value is not None:
            outside = outside | (x > rg.max_value)
        aggs[f"range{i}"] = [F.count_if(x.isNotNull() & outside).alias(f"g{i}"), F.min(x).alias(f"gmin{i}"),
                             F.max(x).alias(f"gmax{i}")]
    for i, d in enumerate(suite.distributions):
        x = F.col(d.column).cast("double")
        aggs[f"distribution{i}"] = [F.stddev_samp(x).alias(f"sd{i}"), F.avg(x).alias(f"mu{i}")]
    return aggs, {"null_cols": null_cols, "fresh": fresh}


def _measure(df: DataFrame, aggs: dict[str, list[Column]]) -> tuple[dict, dict[str, Exception]]:
    """All aggregates of one scan, and the errors of checks that can't be evaluated.

    A check that Spark can't resolve is left out of the scan. If one fails on the
    data, nothing of the scan is left, so each check gets one of its own.
    """
    broken: dict[str, Exception] = {}
    for check, columns in aggs.items():
        try:
            df.agg(*columns).schema
        except AnalysisException as err:
            broken[check] = err
    sound = {check: columns for check, columns in aggs.items() if check not in broken}
    try:
        return df.agg(*(c for columns in sound.values() for c in columns)).first().asDict(), broken
    except Exception:
        row = df.agg(*sound.pop("table")).first().asDict()
    for check, columns in sound.items():
        try:
            row |= df.agg(*columns).first().asDict()
        except Exception as err:
            broken[check] = err
    return row, broken


def _broken(name: str, err: Exception) -> tuple:
    """A check that can't be evaluated reports itself instead of vanishing."""
    return (name, WARNING, f"check failed: {err}", 0.0, 1.0)


def table_exists(name: str, exists: bool) -> tuple:
    if exists:
        return ("table_exists", PASS, f"table {name} exists", 1.0, 1.0)
    return ("table_exists", FAIL, f"table {name} does not exist", 0.0, 1.0)


def evaluate(df: DataFrame, suite: Suite, as_of: dt.datetime, exists: bool = True) -> list[tuple]:
    """Run a suite's checks over ``df`` in one aggregate; result tuples in
    ``RESULT_SCHEMA`` order."""
    out: list[tuple] = []
    out.append(table_exists(suite.table_name, exists))
    if not exists:
        return out
    aggs, meta = _aggregates(df, suite, as_of)
    row, broken = _measure(df, aggs)
    rows = row["rows"]
    ok = rows >= suite.min_records and not (rows == 0 and suite.fail_on_empty)
    out.append(("record_count", PASS if ok else FAIL,
                f"{rows} records (minimum {suite.min_records})", float(rows), float(suite.min_records)))
    if rows == 0 and suite.fail_on_empty:
        return out
    limit = 100.0 * suite.max_null_fraction
    for i, c in enumerate(meta["null_cols"]):
        pct = 100.0 * row[f"n{i}"] / max(rows, 1)
        out.append((f"null_percentage_{c}", PASS if pct <= limit else WARNING,
                    f"{pct:.2f}% NULL in {c} (limit {limit:.2f}%)", pct, limit))
    for i, c in enumerate(meta["fresh"]):
        newest = row[f"f{i}"]
        if newest is None:
            continue
        hours = (as_of - newest).total_seconds() / 3600.0
        out.append((f"data_freshness_{c}", PASS if hours <= suite.freshness_hours else WARNING,
                    f"newest {c} is {hours:.1f} hours old", hours, float(suite.freshness_hours)))
        break
    spark = df.sparkSession
    for i, r in enumerate(suite.rules):
        prefix = "business_rule_" if r.kind == "business" else "sql_check_"
        try:
            if f"rule{i}" in broken:
                raise broken[f"rule{i}"]
            value = row[f"r{i}"] if r.expr is not None else _sql_value(spark, df, suite, r.sql_text)
            out.append(_rule_result(prefix + r.name, r.kind, value))
        except Exception as err:
            out.append(_broken(prefix + r.name, err))
    for i, rg in enumerate(suite.ranges):
        if f"range{i}" in broken:
            out.append(_broken(f"statistical_{rg.name}", broken[f"range{i}"]))
            continue
        n = row[f"g{i}"]
        out.append((f"statistical_{rg.name}", PASS if n == 0 else WARNING,
                    f"{n} values of {rg.column} outside [{rg.min_value}, {rg.max_value}]; "
                    f"observed {row[f'gmin{i}']} .. {row[f'gmax{i}']}", float(n), 0.0))
    for i, d in enumerate(suite.distributions):
        if f"distribution{i}" in broken:
            out.append(_broken(f"distribution_{d.name}", broken[f"distribution{i}"]))
            continue
        sd, mu = row[f"sd{i}"], row[f"mu{i}"]
        if not sd or not mu:
            continue
        cv = sd / mu
        out.append((f"distribution_{d.name}", PASS if cv <= d.max_cv else WARNING,
                    f"coefficient of variation of {d.column} is {cv:.3f}", cv, float(d.max_cv)))
    return out


def _first_value(spark: SparkSession, sql_text: str):
    first = spark.sql(sql_text).limit(1).collect()
    return first[0][0] if first else None


def _sql_value(spark: SparkSession, df: DataFrame, suite: Suite, sql_text: str):
    df.createOrReplaceTempView(suite.table_name)
    return _first_value(spark, sql_text)


def sql_check(spark: SparkSession, name: str, sql_text: str) -> tuple:
    """A user's check, a query of one value over registered views. One that cannot
    be evaluated gives a warning without a metric."""
    name = f"sql_check_{name}"
    try:
        return _rule_result(name, "sql", _first_value(spark, sql_text))
    except Exception as err:
        return (name, WARNING, f"check failed: {err}", None, 1.0)


def _rule_result(name: str, kind: str, value) -> tuple:
    if kind == "business":
        passed = value is True
        return (name, PASS if passed else FAIL, f"rule is {value}", 1.0 if passed else 0.0, 1.0)
    if isinstance(value, bool):
        return (name, PASS if value else FAIL, f"check returned {value}", 1.0 if value else 0.0, 1.0)
    number = _num(value)
    if number is not None:
        return (name, PASS if number > 0 else FAIL, f"check returned {number}", number, 1.0)
    return (name, WARNING, f"check returned {value!r}", 0.0, 1.0)


def results_frame(spark: SparkSession, results: list[tuple]) -> DataFrame:
    return spark.createDataFrame(results, RESULT_SCHEMA)


def range_check(df: DataFrame, name: str, column: str, min_value: float | None = None,
                max_value: float | None = None) -> DataFrame:
    """One row: values strictly outside the band (NULLs excluded), observed min and max."""
    x = F.col(column).cast("double")
    outside = F.lit(False)
    if min_value is not None:
        outside = outside | (x < min_value)
    if max_value is not None:
        outside = outside | (x > max_value)
    n = F.count_if(x.isNotNull() & outside)
    return df.agg(
        F.lit(f"statistical_{name}").alias("check_name"),
        n.cast("double").alias("metric_value"),
        F.min(x).alias("observed_min"),
        F.max(x).alias("observed_max"),
        F.when(n == 0, F.lit(PASS)).otherwise(F.lit(WARNING)).alias("status"),
    )


def gate_summary(results: DataFrame) -> DataFrame:
    """Totals by status, the failing checks (sorted) and the verdict."""
    return results.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == PASS).alias("passed"),
        F.count_if(F.col("status") == WARNING).alias("warnings"),
        F.count_if(F.col("status") == FAIL).alias("failed"),
        F.sort_array(F.collect_list(F.when(F.col("status") == FAIL, F.col("check_name")))).alias("failed_checks"),
    ).withColumn("verdict", F.when(F.col("failed") > 0, F.lit("fail")).otherwise(F.lit("pass")))


def enforce(results: Sequence[tuple]) -> None:
    """Raise if any result is FAIL; warnings only pass through."""
    failed = sorted(r[0] for r in results if r[1] == FAIL)
    if failed:
        raise QualityGateError(f"{len(failed)} quality checks failed: {', '.join(failed)}")


def log_rows(spark: SparkSession, results: list[tuple], table_name: str, as_of: dt.datetime) -> DataFrame:
    """Results in quality-log form (the message is not stored)."""
    rows = [(table_name, r[0], r[3], r[4], r[1], as_of) for r in results]
    return spark.createDataFrame(
        rows, "table_name string, metric_name string, metric_value double, threshold_value double, "
              "status string, check_timestamp timestamp_ntz")


def compare_counts(source: DataFrame, baseline: int = 50, target: DataFrame | None = None,
                   tolerance_percentage: float = 5.0) -> DataFrame:
    """Row count against a fixed baseline (WARNING below it); with a target table,
    also WARNING when the two counts differ by more than the tolerance."""
    sides = source.select(F.lit(True).alias("_src"))
    if target is not None:
        sides = sides.unionByName(target.select(F.lit(False).alias("_src")))
    out = sides.agg(F.count_if(F.col("_src")).alias("source_count"),
                    F.count_if(~F.col("_src")).alias("target_count"))
    out = out.withColumn("baseline_count", F.lit(baseline).cast("long"))
    status = F.when(F.col("source_count") < F.col("baseline_count"), F.lit(WARNING))
    if target is not None:
        diff = F.abs(F.col("source_count") - F.col("target_count")) * 100.0 / F.greatest(
            F.col("source_count"), F.lit(1))
        status = status.when(diff > tolerance_percentage, F.lit(WARNING))
    out = out.withColumn("status", status.otherwise(F.lit(PASS)))
    keep = ["source_count", "baseline_count", "status"] + (["target_count"] if target is not None else [])
    return out.select(*keep)
