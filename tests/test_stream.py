"""Streaming ingest gives the batch load's table for any file split, stop and restart."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

import oracle
from conftest import folder
from tidewatch.plans import common as C
from tidewatch.plans import loads as L
from tidewatch.sources import snapshots as SN
from tidewatch.sources import tables as T
from tidewatch.streaming import ingest
from tidewatch.streaming.ingest import incremental_ingest


def _land(spark, pages, landing, name, cond):
    """Write the pages meeting ``cond`` as one file in the landing folder."""
    tmp = f"{landing}-tmp-{name}"
    pages.where(cond).coalesce(1).write.parquet(tmp)
    part = glob.glob(f"{tmp}/part-*.parquet")[0]
    shutil.copy(part, f"{landing}/{name}.parquet")


def test_stream_with_restart_equals_batch_load(spark, scratch):
    data = folder("odd")
    for source in ("coins", "repos"):
        pages = T.read_table(spark, data, L.PAGE_TABLES[source])
        days = sorted(r[0] for r in pages.select(F.to_date("landed_at")).distinct().collect())
        landing = f"{scratch}/landing-{source}"
        os.makedirs(landing)
        warehouse = f"{scratch}/wh-{source}"
        path = L.ensure_table(spark, data, warehouse, source, None)
        run = dict(source=source, table=path, checkpoint=f"{warehouse}/_ckpt",
                   quarantine_dir=f"{warehouse}/quarantine", max_files_per_trigger=1, schema=pages.schema)
        # The newest landing day arrives first, then the rest, with a stop in between.
        _land(spark, pages, landing, "a", F.to_date("landed_at") == days[-1])
        incremental_ingest(spark, landing, **run)
        for i, d in enumerate(days[:-1]):
            _land(spark, pages, landing, f"b{i}", F.to_date("landed_at") == d)
        _land(spark, pages, landing, "replay", F.col("page_id") == pages.first().page_id)
        incremental_ingest(spark, landing, **run)
        incremental_ingest(spark, landing, **run)  # nothing new: no change
        streamed = oracle.rows_of_spark(SN.read_snapshots(spark, path, L.SPECS[source]))
        batch = oracle.rows_of_spark(L.daily_load(spark, data, source, f"{scratch}/batch-{source}"))
        assert streamed == batch


@pytest.mark.parametrize("source", ["coins", "posts", "repos"])
def test_landing_table_of_several_files(spark, scratch, source):
    data = folder("odd")
    for name in (L.PAGE_TABLES[source], L.SNAPSHOT_TABLES[source], T.LEXICON):
        T.read_table(spark, data, name).repartition(3).write.parquet(T.table_path(f"{scratch}/data", name))
    streamed = L.stream_load(spark, f"{scratch}/data", source, f"{scratch}/stream")
    batch = L.daily_load(spark, data, source, f"{scratch}/batch")
    assert oracle.rows_of_spark(streamed) == oracle.rows_of_spark(batch)


def test_replayed_pages_never_reach_the_merge(spark, scratch, monkeypatch):
    pages = T.read_table(spark, folder("odd"), "coin_pages")
    ids = sorted(r[0] for r in pages.select("page_id").distinct().collect())
    landing, table = f"{scratch}/landing", f"{scratch}/coins"
    os.makedirs(landing)
    merged = []
    writer = ingest.micro_batch_writer

    def watched(*args):
        write = writer(*args)
        return lambda batch, n: (merged.extend(r[0] for r in batch.select("page_id").collect()), write(batch, n))

    monkeypatch.setattr(ingest, "micro_batch_writer", watched)
    run = dict(source="coins", table=table, checkpoint=f"{scratch}/checkpoint", quarantine_dir=f"{scratch}/quarantine", max_files_per_trigger=1, schema=pages.schema)
    half = ids[: len(ids) // 2]
    _land(spark, pages, landing, "a", F.col("page_id").isin(half))
    _land(spark, pages, landing, "b", F.col("page_id").isin(half[:3] + ids[len(half):]))
    incremental_ingest(spark, landing, **run)
    assert sorted(merged) == ids
    before = oracle.rows_of_spark(spark.read.parquet(table).drop("run_date"))
    _land(spark, pages, landing, "c", F.col("page_id").isin(ids))
    incremental_ingest(spark, landing, **run)  # a restart, and every page once more
    assert sorted(merged) == ids
    # a stream that has forgotten the pages merges them again, to no effect
    incremental_ingest(spark, landing, **run | {"checkpoint": f"{scratch}/other"})
    assert len(merged) > len(ids)
    assert oracle.rows_of_spark(spark.read.parquet(table).drop("run_date")) == before


@pytest.mark.parametrize("source", ["posts", "repos"])
def test_micro_batch_is_computed_once(spark, scratch, monkeypatch, source):
    """Also where nothing stays cached, as on executors that are short of memory."""
    data = folder("odd")
    pages = T.read_table(spark, data, L.PAGE_TABLES[source]).dropDuplicates(["page_id"])
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(type(pages), "persist", lambda df, *level: df)
    lexicon = C.lexicon(spark, data) if source == "posts" else None
    write = ingest.micro_batch_writer(spark, source, f"{scratch}/table", f"{scratch}/quarantine", lexicon)
    write(pages.mapInArrow(counted, pages.schema), 0)
    assert computed.value == pages.count()
    assert spark.read.parquet(f"{scratch}/table").count() > 0
    assert not glob.glob(f"{scratch}/_staging/*/*/part-*")  # the pages aren't kept twice
