"""Row-level enrichment: flags, sentiment, time filters, snapshot stamps, dedup."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import keywords
from tidewatch.functions.sentiment import Lexicon, with_sentiment
from tidewatch.functions.times import from_epoch_seconds, from_iso_text


def flag_posts(posts: DataFrame, whole_word: bool = False, out: str = "ai_related") -> DataFrame:
    return posts.withColumn(out, keywords.post_flag(whole_word))


def flag_repos(repos: DataFrame, out: str = "ai_related") -> DataFrame:
    return repos.withColumn(out, keywords.repo_flag())


def flag_coins(coins: DataFrame, out: str = "ai_related") -> DataFrame:
    return coins.withColumn(out, keywords.coin_flag())


def score_posts(posts: DataFrame, lexicon: DataFrame | Lexicon, out: str = "sentiment_score") -> DataFrame:
    return with_sentiment(posts, lexicon, out=out)


def ts(value: dt.datetime | str) -> Column:
    """A zone-less timestamp literal."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.replace(tzinfo=None)).cast("timestamp_ntz")


def day(value: dt.datetime | str) -> Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.date())


def filter_recent(df: DataFrame, col: str, as_of: dt.datetime, days: int | None = None,
                  hours: float | None = None) -> DataFrame:
    """Rows of the last ``days`` calendar days (today - days .. today, by the date of
    ``col``) or of the last ``hours`` before ``as_of``; never after ``as_of``."""
    c = F.col(col)
    if hours is not None:
        lower = ts(as_of - dt.timedelta(hours=hours))
        return df.where((c >= lower) & (c <= ts(as_of)))
    if days is None:
        days = 0
    start = as_of.date() - dt.timedelta(days=days)
    return df.where((F.to_date(c) >= F.lit(start)) & (c <= ts(as_of)))


def stamp_snapshot(df: DataFrame, at: dt.datetime | Column) -> DataFrame:
    """``run_date`` and ``extracted_at`` from one clock for the whole batch, or from
    each record's own."""
    moment = at if isinstance(at, Column) else ts(at)
    return df.withColumns({"run_date": F.to_date(moment), "extracted_at": moment})


def latest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row greatest in ``order``. A partial aggregate
    (``max_by`` of the whole row) runs before the shuffle, so a hot key costs
    one row per map task, not all of its rows in one task."""
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*rest), F.struct(*order_cols)).alias("_row")
    )
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in rest]).select(*df.columns)


def normalize_timestamps(df: DataFrame, epoch_cols: Sequence[str] = (), iso_cols: Sequence[str] = ()) -> DataFrame:
    """Epoch seconds (possibly fractional) and ISO-8601 text to zone-less UTC
    timestamps; text that is not a timestamp becomes NULL."""
    changes = {c: from_epoch_seconds(F.col(c)) for c in epoch_cols}
    changes |= {c: from_iso_text(F.col(c).cast("string")) for c in iso_cols}
    return df.withColumns(changes) if changes else df


def filter_flagged(df: DataFrame, flag: str = "ai_related", not_null: Sequence[str] = ()) -> DataFrame:
    """Rows whose flag is true and whose ``not_null`` columns are set."""
    cond = F.coalesce(F.col(flag), F.lit(False))
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)
