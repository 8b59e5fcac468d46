"""Daily loads: landed pages -> parsed, flagged (and scored) records -> upsert into
the dated snapshot tables of a warehouse folder.

The warehouse folder holds one table per entity (``post_snapshots`` and so on,
partitioned by ``run_date``) and a ``quarantine`` folder of rejected pages and
records. When a warehouse table does not exist yet it is created from the
snapshot table of the source folder, with flags and sentiment computed from
each row's own text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.sentiment import Lexicon, with_sentiment
from tidewatch.operators import enrich
from tidewatch.plans import common as C
from tidewatch.session import work_dir
from tidewatch.sources import pages as P
from tidewatch.sources import snapshots as SN
from tidewatch.sources import tables as T
from tidewatch.sources import warehouse as W

SPECS = {"posts": SN.POSTS, "repos": SN.REPOS, "coins": SN.COINS}
PAGE_TABLES = {"posts": T.POST_PAGES, "repos": T.REPO_PAGES, "coins": T.COIN_PAGES}
SNAPSHOT_TABLES = {"posts": T.POSTS, "repos": T.REPOS, "coins": T.COINS}


def enrich_records(df: DataFrame, source: str, lexicon: Lexicon | DataFrame | None) -> DataFrame:
    """Add the computed columns of a source: AI flag, and post sentiment."""
    if source == "posts":
        return with_sentiment(enrich.flag_posts(df), lexicon)
    if source == "repos":
        return enrich.flag_repos(df)
    return enrich.flag_coins(df)


def records_batch(good: DataFrame, source: str, lexicon: Lexicon | DataFrame | None) -> DataFrame:
    """Accepted page records as snapshot rows with their landing order."""
    stamped = enrich.stamp_snapshot(good, F.col("fetched_at"))
    spec = SPECS[source]
    return enrich_records(stamped, source, lexicon).select(*spec.columns, *SN.ORDER)


def table_path(warehouse: str, source: str) -> str:
    return f"{warehouse}/{SPECS[source].name}"


def ensure_table(spark: SparkSession, folder: str, warehouse: str, source: str, lexicon: Lexicon | DataFrame | None) -> str:
    """The warehouse table of a source, created from the folder's snapshots if absent."""
    path = table_path(warehouse, source)
    if not W.table_exists(spark, path):
        # Range partitioning on (run_date, id) balances the write even when one
        # date holds a large share of rows, keeps each task to a few dates (few
        # files per date), and spreads the text work over all tasks.
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows = T.read_table(spark, folder, SNAPSHOT_TABLES[source]).repartitionByRange(parts, "run_date", "id")
        SN.initialize(spark, enrich_records(rows, source, lexicon), path, SPECS[source])
    return path


def load_pages(spark: SparkSession, pages: DataFrame, source: str, path: str, lexicon: Lexicon | DataFrame | None,
               quarantine_dir: str, before_merge: Callable[[DataFrame], None] | None = None) -> None:
    """Parse landed pages, quarantine rejects and upsert the accepted records.
    ``before_merge`` sees those records while the table is still as it was."""
    fmt = P.FORMATS[source]
    # Bodies are parsed once for both the quarantine and the upsert.
    checked = P.check_pages(P.distinct_pages(pages), fmt).persist()
    good, rejects = P.parse_checked(checked, fmt)
    try:
        W.append_new_rows(spark, rejects, quarantine_dir)
        if before_merge:
            good.persist()  # typed once for both uses
            before_merge(good)
        SN.upsert(spark, path, records_batch(good, source, lexicon), SPECS[source])
    finally:
        good.unpersist()
        checked.unpersist()


def daily_load(spark: SparkSession, folder: str, source: str, warehouse: str | None = None) -> DataFrame:
    warehouse = warehouse or work_dir(spark, "warehouse")
    lexicon = C.lexicon(spark, folder) if source == "posts" else None
    path = ensure_table(spark, folder, warehouse, source, lexicon)
    pages = T.read_table(spark, folder, PAGE_TABLES[source])
    load_pages(spark, pages, source, path, lexicon, f"{warehouse}/quarantine/{source}")
    return SN.read_snapshots(spark, path, SPECS[source])


def posts_daily_load(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load landed listing pages into the post snapshot table (flag, score, upsert)."""
    return daily_load(spark, folder, "posts", warehouse)


def repos_daily_load(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load landed search pages into the repository snapshot table (flag, upsert)."""
    return daily_load(spark, folder, "repos", warehouse)


def coins_daily_load(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load landed market pages into the coin snapshot table (flag, upsert)."""
    return daily_load(spark, folder, "coins", warehouse)


def stream_load(spark: SparkSession, folder: str, source: str, warehouse: str | None = None) -> DataFrame:
    """Stream the landed pages of a source into its snapshot table and return it."""
    from tidewatch.streaming.ingest import incremental_ingest, landing_files

    warehouse = warehouse or work_dir(spark, "warehouse")
    lexicon = C.lexicon(spark, folder) if source == "posts" else None
    path = ensure_table(spark, folder, warehouse, source, lexicon)
    landing, names = landing_files(spark, folder, PAGE_TABLES[source])
    incremental_ingest(
        spark, landing, source, path, f"{warehouse}/_checkpoints/{source}", f"{warehouse}/quarantine/{source}",
        lexicon, file_glob=names)
    return SN.read_snapshots(spark, path, SPECS[source])


def posts_stream_ingest(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Incremental post ingest: landed listing pages as a stream, upserted per micro-batch."""
    return stream_load(spark, folder, "posts", warehouse)


def repos_stream_ingest(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Incremental repository ingest from the landed search pages read as a stream."""
    return stream_load(spark, folder, "repos", warehouse)


def coins_stream_ingest(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Incremental coin ingest from the landed market pages read as a stream."""
    return stream_load(spark, folder, "coins", warehouse)


# -- DuckDB statements of the load result -----------------------------------

def _load_sql(source: str) -> str:
    from tidewatch.plans import landing

    spec = SPECS[source]
    parsed = {"posts": landing.PARSE_POST_PAGES_SQL, "repos": landing.PARSE_REPO_PAGES_SQL,
              "coins": landing.PARSE_COIN_PAGES_SQL}[source]
    computed = ("ai_related", "sentiment_score", "run_date", "extracted_at")
    record_cols = [c for c in spec.columns if c not in computed]
    batch_raw = (f"batch_raw AS (SELECT {', '.join(record_cols)}, fetched_at::DATE AS run_date, "
                 f"fetched_at AS extracted_at, {{'f': fetched_at, 'p': page_id, 'r': record_index}} AS o "
                 f"FROM parsed)")
    if source == "posts":
        enrich_sql = (C.scored_posts_cte("batch_raw", "batch") + ",\n"
                      + C.scored_posts_cte("post_snapshots", "target"))
        batch, target = "scored_batch", "scored_target"
    else:
        flag = C.REPO_FLAG_SQL if source == "repos" else C.COIN_FLAG_SQL
        table = SNAPSHOT_TABLES[source]
        enrich_sql = (f"flagged_batch AS (SELECT *, {flag} AS ai_related FROM batch_raw),\n"
                      f"flagged_target AS (SELECT *, {flag} AS ai_related FROM {table})")
        batch, target = "flagged_batch", "flagged_target"
    first = "arg_max" if spec.fixed_from_last else "arg_min"
    fixed = ", ".join(f"'{c}': {c}" for c in spec.fixed)
    updated = ", ".join(f"'{c}': {c}" for c in spec.updated)
    cols = ["coalesce(t.id, a.id) AS id", "coalesce(t.run_date, a.run_date) AS run_date"]
    for c in spec.columns[2:]:
        if c in spec.fixed:
            cols.append(f"CASE WHEN t.id IS NOT NULL THEN t.{c} ELSE a.bf.{c} END AS {c}")
        else:
            cols.append(f"CASE WHEN a.id IS NOT NULL THEN a.bu.{c} ELSE t.{c} END AS {c}")
    return f"""WITH parsed AS ({parsed}),
{batch_raw},
{enrich_sql},
agg AS (SELECT id, run_date, {first}({{{fixed}}}, o) AS bf, arg_max({{{updated}}}, o) AS bu
        FROM {batch} GROUP BY id, run_date),
tgt AS (SELECT DISTINCT ON (id, run_date) * FROM {target})
SELECT {', '.join(cols)}
FROM tgt t FULL OUTER JOIN agg a ON t.id = a.id AND t.run_date = a.run_date"""


POSTS_DAILY_LOAD_SQL = _load_sql("posts")
REPOS_DAILY_LOAD_SQL = _load_sql("repos")
COINS_DAILY_LOAD_SQL = _load_sql("coins")
# The stream ends with the table one batch load of every landed page gives.
POSTS_STREAM_INGEST_SQL = POSTS_DAILY_LOAD_SQL
REPOS_STREAM_INGEST_SQL = REPOS_DAILY_LOAD_SQL
COINS_STREAM_INGEST_SQL = COINS_DAILY_LOAD_SQL
