"""Jobs that go on from where their last run stopped: incidents, profile histories,
score forecasts, deep rankings and rising posts."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import history as H
from tidewatch.operators import next_scores as N
from tidewatch.operators.enrich import latest_rows
from tidewatch.operators.rank_index import build_rank_index, indexed_page
from tidewatch.plans.common import POST_FLAG_SQL
from tidewatch.plans.landing import PARSE_POST_PAGES_SQL
from tidewatch.session import work_dir
from tidewatch.sources import tables as T
from tidewatch.sources import warehouse as W

PROFILE = ("name", "full_name", "description", "language", "topics")


def quality_incidents(spark: SparkSession, folder: str, notices: str | None = None) -> DataFrame:
    """Failing quality checks as incidents, from the first bad result to the next good
    one. Each incident gives one notice when it opens and one when it recovers;
    those already under ``notices`` aren't written again."""
    found = W.stored(H.incidents(T.read_table(spark, folder, T.CHECKS)), "incidents")
    W.append_new_rows(spark, H.notices(found), notices or work_dir(spark, "notices"))
    return found


QUALITY_INCIDENTS_SQL = """WITH results AS (
  SELECT table_name, metric_name, check_timestamp, bool_and(status = 'PASS') AS good, bool_or(status = 'FAIL') AS failed
  FROM check_history GROUP BY ALL),
marked AS (
  SELECT *, min(CASE WHEN good THEN check_timestamp END) OVER (
    PARTITION BY table_name, metric_name ORDER BY check_timestamp ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_good
  FROM results)
SELECT table_name, metric_name, min(check_timestamp) AS opened_at, next_good AS recovered_at, count(*) AS bad_results,
       CASE WHEN bool_or(failed) THEN 'FAIL' ELSE 'WARNING' END AS worst_status
FROM marked WHERE NOT good GROUP BY table_name, metric_name, next_good"""


def repo_profile_history(spark: SparkSession, folder: str, history: str | None = None, settle_days: int = 3) -> DataFrame:
    """One row per period in which a repository's name, description, language and
    topics stayed the same.

    A further run with the same ``history`` reads only the days that it doesn't
    hold yet. The last ``settle_days`` aren't stored but folded anew each time, as
    their snapshots may still arrive or change. For changes to older days, build
    into a new ``history``.
    """
    store = history or work_dir(spark, "profile-history")
    snapshots = T.read_table(spark, folder, T.REPOS)
    # a run writes what it closed and what is current then; it counts once complete
    runs = sorted(d.rsplit("run=", 1)[-1] for d in W.list_dirs(spark, store) if W.path_exists(spark, f"{d}/_SUCCESS"))
    stored = dt.date.fromisoformat(runs[-1][:10]) if runs else None
    newest = snapshots.agg(F.max("run_date")).first()[0]
    settled = newest and newest - dt.timedelta(days=settle_days)
    if settled and (stored is None or settled > stored):
        run = f"{settled}_{uuid.uuid4().hex[:12]}"
        found = _continued(spark, store, runs, snapshots.where(F.col("run_date") <= settled), stored)
        state = F.when(F.col("valid_to").isNull(), F.lit("current")).otherwise(F.lit("closed"))
        found.withColumn("state", state).write.partitionBy("state").parquet(f"{store}/run={run}")
        runs, stored = [*runs, run], settled
    versions = _continued(spark, store, runs, snapshots, stored)
    if not runs:
        return versions
    return _versions(spark, store).where(F.col("run").isin(runs) & (F.col("state") == "closed")).select(versions.columns).unionByName(versions)


def _versions(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store)


def _continued(spark: SparkSession, store: str, runs: list[str], snapshots: DataFrame, stored: dt.date | None) -> DataFrame:
    """The versions that were current after the last run, with the snapshots since."""
    if not runs:
        return H.versions(snapshots, PROFILE)
    current = _versions(spark, store).where((F.col("run") == runs[-1]) & (F.col("state") == "current"))
    return H.versions(snapshots.where(F.col("run_date") > stored), PROFILE, current)


REPO_PROFILE_HISTORY_SQL = """WITH marked AS (
  SELECT *, row(name, full_name, description, language, topics) AS profile,
         lag(row(name, full_name, description, language, topics)) OVER (PARTITION BY id ORDER BY run_date) AS before,
         row_number() OVER (PARTITION BY id ORDER BY run_date) AS place
  FROM repo_snapshots),
numbered AS (
  SELECT *, sum(CASE WHEN place = 1 OR profile IS DISTINCT FROM before THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY run_date)::INT AS version FROM marked)
SELECT id, version, min(run_date) AS valid_from, lead(min(run_date)) OVER (PARTITION BY id ORDER BY version) - 1 AS valid_to, count(*) AS snapshots,
       arg_min(row(name), run_date)[1] AS name, arg_min(row(full_name), run_date)[1] AS full_name, arg_min(row(description), run_date)[1] AS description,
       arg_min(row(language), run_date)[1] AS language, arg_min(row(topics), run_date)[1] AS topics
FROM numbered GROUP BY id, version"""


def next_day_scores(spark: SparkSession, folder: str, model: str | None = None, since: dt.date = dt.date(2026, 12, 1)) -> DataFrame:
    """The score that each post first seen from ``since`` on will have a day later,
    beside the actual one where it is known. The model is learned from the days
    before and saved under ``model``; if one is there, it is used."""
    path = model or work_dir(spark, "growth-model")
    posts = T.read_table(spark, folder, T.POSTS).select("id", "run_date", "score", "num_comments")
    if not W.table_exists(spark, path):
        W.write_table(N.learn_growth(N.first_snapshots(posts.where(F.col("run_date") < since))), path, None)
    new = N.first_snapshots(posts).where((F.col("run_date") >= since) & F.col("first_score").isNotNull())
    return N.predict_scores(new, W.read_table(spark, path)).select("id", "run_date", "first_score", "predicted", "actual")


def deep_ranking_page(spark: SparkSession, folder: str, page: int = 4, per_page: int = 25, index: str | None = None) -> DataFrame:
    """Any page of each community's ranking of posts by score, each post counted once
    by its newest snapshot. The ranking is indexed once under ``index``; after that
    a page reads only its own rows, in a community of any size."""
    order = [F.desc_nulls_last("score"), F.asc("id")]
    path = index or work_dir(spark, "post-ranking")
    if not W.table_exists(spark, f"{path}/ranges"):
        posts = T.read_table(spark, folder, T.POSTS).select("subreddit", "id", "title", "score", "run_date")
        build_rank_index(latest_rows(posts, ["id"], ["run_date"]), path, ["subreddit"], order)
    return indexed_page(spark, path, ["subreddit"], order, per_page, page).select("subreddit", "rank", "id", "title", "score")


DEEP_RANKING_PAGE_SQL = """WITH latest AS (
  SELECT * FROM post_snapshots QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date DESC) = 1)
SELECT subreddit, row_number() OVER (PARTITION BY subreddit ORDER BY score DESC NULLS LAST, id)::INT AS rank, id, title, score
FROM latest QUALIFY rank BETWEEN 76 AND 100"""


def rising_posts_stream(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """AI posts that take off: what each post gained from one sighting on a landed
    listing page to the next, kept up to date as pages land."""
    from tidewatch.streaming.ingest import landing_files
    from tidewatch.streaming.rising import follow_scores

    schema = T.read_table(spark, folder, T.POST_PAGES).schema
    landing, names = landing_files(spark, folder, T.POST_PAGES)
    return follow_scores(spark, landing, store or work_dir(spark, "rising-posts"), schema, file_glob=names)


RISING_POSTS_STREAM_SQL = f"""WITH sighted AS (
  SELECT *, {POST_FLAG_SQL} AS ai_related
  FROM ({PARSE_POST_PAGES_SQL}) WHERE id IS NOT NULL AND score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY page_id DESC, record_index DESC) = 1),
paired AS (
  SELECT *, lag(fetched_at) OVER post AS previous_at, lag(score) OVER post AS previous_score
  FROM sighted WINDOW post AS (PARTITION BY id ORDER BY fetched_at))
SELECT id, fetched_at, score, previous_at, previous_score, score::BIGINT - previous_score AS gain,
       (score::BIGINT - previous_score) / (epoch_us(fetched_at - previous_at) / 3.6e9) AS gain_per_hour
FROM paired WHERE ai_related AND previous_at IS NOT NULL"""
