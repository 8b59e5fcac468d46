"""Landed API pages: flatten JSON bodies into typed rows, quarantining bad input.

Bodies are parsed once into Spark's VARIANT type, which keeps the difference
between an absent key and a JSON null (absent keys take the source's defaults,
nulls stay NULL). A page is rejected when its HTTP status is not 200, when the
body is missing or not JSON, or when it lacks the listing envelope; a record is
rejected when a required field is absent or does not convert to its type. Good
records of a page survive a bad neighbour.

Exact replays of a page (same ``page_id``) are collapsed with a partial
aggregate before parsing, so a hot page costs one row per map task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import from_epoch_seconds, from_iso_text


@dataclass(frozen=True)
class Field:
    name: str
    key: str
    kind: str  # string, int, bigint, number, timestamp_text, epoch_seconds, string_array
    required: bool = False
    absent: object = None  # value when the key is absent (optional fields)


@dataclass(frozen=True)
class PageFormat:
    source: str
    envelope: str  # JSON path of the record array
    record: str  # JSON path of a record inside an array element ('$' for the element itself)
    fields: tuple[Field, ...]
    page_cols: tuple[str, ...]  # landing columns carried to every record


POST_FORMAT = PageFormat(
    "posts", "$.data.children", "$.data",
    (
        Field("id", "id", "string", True),
        Field("title", "title", "string", True),
        Field("selftext", "selftext", "string", absent=""),
        Field("score", "score", "int", True),
        Field("num_comments", "num_comments", "int", True),
        Field("created_utc", "created_utc", "epoch_seconds", True),
        Field("subreddit", "subreddit", "string", True),
        Field("author", "author", "string", absent="[deleted]"),
        Field("url", "url", "string", absent=""),
    ),
    ("fetched_at",),
)

REPO_FORMAT = PageFormat(
    "repos", "$.items", "$",
    (
        Field("id", "id", "bigint", True),
        Field("name", "name", "string", True),
        Field("full_name", "full_name", "string", True),
        Field("description", "description", "string", absent=""),
        Field("stars", "stargazers_count", "int", True),
        Field("forks", "forks_count", "int", True),
        Field("watchers", "watchers_count", "int", True),
        Field("language", "language", "string", absent=""),
        Field("created_at", "created_at", "timestamp_text", True),
        Field("updated_at", "updated_at", "timestamp_text", True),
        Field("size_kb", "size", "int", True),
        Field("open_issues", "open_issues_count", "int", True),
        Field("topics", "topics", "string_array", absent=[]),
    ),
    ("fetched_at", "search_query"),
)

COIN_FORMAT = PageFormat(
    "coins", "$", "$",
    (
        Field("id", "id", "string", True),
        Field("symbol", "symbol", "string", True),
        Field("name", "name", "string", True),
        Field("current_price", "current_price", "decimal(20,8)", True),
        Field("market_cap", "market_cap", "whole", True),
        Field("market_cap_rank", "market_cap_rank", "int", True),
        Field("volume_24h", "total_volume", "whole", True),
        Field("price_change_24h", "price_change_percentage_24h", "decimal(10,4)"),
        Field("price_change_7d", "price_change_percentage_7d_in_currency", "decimal(10,4)"),
        Field("last_updated", "last_updated", "timestamp_text", True),
    ),
    ("fetched_at",),
)

FORMATS = {f.source: f for f in (POST_FORMAT, REPO_FORMAT, COIN_FORMAT)}

REJECT_COLS = ("source", "page_id", "record_index", "reason")


def _path(key: str) -> str:
    return "$." + key if key.isidentifier() else f"$['{key}']"


def _raw(rec: Column, key: str) -> Column:
    """The field as VARIANT: SQL NULL when absent, a variant null for JSON null."""
    return F.try_variant_get(rec, _path(key), "variant")


def _convert(raw: Column, kind: str) -> Column:
    """Typed value of a present field; NULL when it does not convert."""
    if kind in ("string", "int", "bigint"):
        return F.try_variant_get(raw, "$", kind)
    if kind == "string_array":
        return F.try_variant_get(raw, "$", "array<string>")
    if kind.startswith("decimal"):
        exact = F.try_variant_get(raw, "$", "decimal(38,18)")
        return exact.try_cast(kind)
    if kind == "whole":
        exact = F.try_variant_get(raw, "$", "decimal(38,10)")
        return F.round(exact, 0).try_cast("bigint")
    if kind == "epoch_seconds":
        return from_epoch_seconds(F.try_variant_get(raw, "$", "decimal(38,6)"))
    if kind == "timestamp_text":
        return from_iso_text(F.try_variant_get(raw, "$", "string"))
    raise ValueError(kind)


# What each kind of field looks like in JSON, as Spark names a variant's type.
_JSON_TYPES = {
    "string": "^STRING$",
    "timestamp_text": "^STRING$",
    "int": "^BIGINT$",
    "bigint": "^BIGINT$",
    "string_array": "^ARRAY<(STRING|VOID)>$",
}
_JSON_NUMBER = "^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _type_ok(raw: Column, kind: str) -> Column:
    """Whether a present field holds a value of its type (JSON null counts as
    present). A quoted number is text, and a fraction is no whole number."""
    ok = F.schema_of_variant(raw).rlike(_JSON_TYPES.get(kind, _JSON_NUMBER))
    if kind in ("int", "bigint"):
        ok = ok & F.try_variant_get(raw, "$", kind).isNotNull()  # within range
    return F.is_variant_null(raw) | F.coalesce(ok, F.lit(False))


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per page_id (replayed rows are exact copies)."""
    return pages.dropDuplicates(["page_id"])


def _with_doc(pages: DataFrame) -> DataFrame:
    """Parse each body once into a ``_doc`` VARIANT column (NULL when not JSON)."""
    return pages.withColumn("_doc", F.try_parse_json(F.col("body")))


def _page_reason(fmt: PageFormat) -> tuple[Column, Column]:
    doc = F.col("_doc")
    records = F.try_variant_get(doc, fmt.envelope, "array<variant>")
    reason = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("http_status"))
        .when(doc.isNull(), F.lit("unparsable"))
        .when(records.isNull(), F.lit("shape"))
    )
    return reason, records


def check_pages(pages: DataFrame, fmt: PageFormat) -> DataFrame:
    """Each page parsed once: ``page_reason`` (NULL for a good page) and the
    record array. Persist it when both records and rejects are needed."""
    reason, records = _page_reason(fmt)
    return _with_doc(pages).select(
        "page_id", *fmt.page_cols, reason.alias("page_reason"), records.alias("_records"))


def explode_records(checked: DataFrame, fmt: PageFormat) -> tuple[DataFrame, DataFrame]:
    """From checked pages: the rejected pages, and one row per record of the good
    pages with ``record_index``, the record's fields as VARIANT and ``missing``,
    the names of required fields that are absent or of the wrong type."""
    rejected_pages = checked.where(F.col("page_reason").isNotNull()).select(
        "page_id", *fmt.page_cols, "page_reason")
    exploded = checked.where(F.col("page_reason").isNull()).select(
        "page_id", *fmt.page_cols, F.posexplode("_records").alias("record_index", "_elem"))
    rec = F.col("_elem") if fmt.record == "$" else F.try_variant_get(F.col("_elem"), fmt.record, "variant")
    fields = exploded.select(
        "page_id", *fmt.page_cols, F.col("record_index").cast("int").alias("record_index"),
        *[_raw(rec, f.key).alias(f"_raw_{f.name}") for f in fmt.fields],
    )
    problems = [
        F.when(F.col(f"_raw_{f.name}").isNull() | ~_type_ok(F.col(f"_raw_{f.name}"), f.kind), F.lit(f.key))
        for f in fmt.fields if f.required
    ]
    return rejected_pages, fields.withColumn("missing", F.array_compact(F.array(*problems)))


def _typed(fmt: PageFormat) -> list[Column]:
    cols = []
    for f in fmt.fields:
        raw = F.col(f"_raw_{f.name}")
        value = F.when(_type_ok(raw, f.kind), _convert(raw, f.kind))
        if not f.required:
            if f.kind == "string_array":
                default = F.array().cast("array<string>")
            else:
                default = F.lit(f.absent)
            value = F.when(raw.isNull(), default).otherwise(value)
        cols.append(value.alias(f.name))
    return cols


def parse_checked(checked: DataFrame, fmt: PageFormat) -> tuple[DataFrame, DataFrame]:
    """Accepted records and rejects of checked pages (see :func:`parse_pages`)."""
    rejected_pages, records = explode_records(checked, fmt)
    good = records.where(F.size("missing") == 0).select(
        "page_id", "record_index", *fmt.page_cols, *_typed(fmt))
    bad_records = records.where(F.size("missing") > 0).select(
        F.lit(fmt.source).alias("source"), "page_id", "record_index", F.lit("missing_field").alias("reason"))
    bad_pages = rejected_pages.select(
        F.lit(fmt.source).alias("source"), "page_id", F.lit(None).cast("int").alias("record_index"),
        F.col("page_reason").alias("reason"))
    return good, bad_pages.unionByName(bad_records)


def parse_pages(pages: DataFrame, fmt: PageFormat, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Accepted records and rejects (``source, page_id, record_index, reason``).

    Accepted rows carry ``page_id``, ``record_index``, the landing columns of
    the format and the typed fields. With ``dedupe`` replayed pages count once.
    """
    src = distinct_pages(pages) if dedupe else pages
    return parse_checked(check_pages(src, fmt), fmt)


def quarantine(pages_by_source: dict[str, DataFrame]) -> DataFrame:
    """Every rejected page or record across sources, with its reason."""
    out = None
    for source, pages in pages_by_source.items():
        _, rejects = parse_pages(pages, FORMATS[source])
        out = rejects if out is None else out.unionByName(rejects)
    return out


def landing_health(pages_by_source: dict[str, DataFrame]) -> DataFrame:
    """Per source and fetch date: pages, replays, failed and unparsable pages,
    accepted records and mean landing delay."""
    out = None
    for source, pages in pages_by_source.items():
        fmt = FORMATS[source]
        fetch_date = F.to_date("fetched_at")
        landed = pages.groupBy(fetch_date.alias("fetch_date")).agg(
            F.count(F.lit(1)).alias("_rows"))
        distinct = distinct_pages(pages)
        reason, records = _page_reason(fmt)
        checked = _with_doc(distinct).select("page_id", "fetched_at", "landed_at", reason.alias("reason"))
        per_page = checked.groupBy(F.to_date("fetched_at").alias("fetch_date")).agg(
            F.count(F.lit(1)).alias("pages"),
            F.count_if(F.col("reason") == "http_status").alias("non_ok"),
            F.count_if(F.col("reason").isin("unparsable", "shape")).alias("unparsable"),
            F.avg(F.timestamp_diff("MICROSECOND", F.col("fetched_at"), F.col("landed_at"))).alias("_delay_us"),
        )
        good, _ = parse_pages(distinct, fmt, dedupe=False)
        accepted = good.groupBy(F.to_date("fetched_at").alias("fetch_date")).agg(
            F.count(F.lit(1)).alias("records"))
        joined = per_page.join(landed, "fetch_date").join(accepted, "fetch_date", "left")
        rows = joined.select(
            F.lit(source).alias("source"), "fetch_date", "pages",
            (F.col("_rows") - F.col("pages")).alias("replays"), "non_ok", "unparsable",
            F.coalesce(F.col("records"), F.lit(0)).alias("records"),
            (F.col("_delay_us") / F.lit(1e6)).alias("mean_delay_seconds"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def dedupe_last(records: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the record last in ``order`` (all its columns)."""
    rest = [c for c in records.columns if c not in keys]
    picked = records.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_r"))
    return picked.select(*keys, *[F.col("_r")[c].alias(c) for c in rest])
