import datetime as dt

import pytest

from tidewatch.operators import series as S
from tidewatch.operators.moments import daily_moments, merged, refresh_moments, summary_of_moments
from tidewatch.plans import relabel
from tidewatch.sources import warehouse as W

AS_OF = dt.datetime(2026, 12, 29, 23, 59, 59)
SCHEMAS = {"posts": "sentiment_score double", "repos": "stars int", "coins": "price_change_24h decimal(10,4)"}


def day(n):
    return dt.date(2026, 11, 1) + dt.timedelta(n)


def sources(spark, days, shift=0):
    made = {}
    for i, (name, measure) in enumerate(SCHEMAS.items()):
        rows = [(f"{d}-{k}", day(d), (d * k + i) % 3 != 0 if k else None, str((d + k * 7 + shift) % 5 / 4) if name == "posts" else str(d + k + shift))
                for d in days for k in range(1 + (d * (i + 2)) % 7)]
        df = spark.createDataFrame(rows, "id string, run_date date, ai_related boolean, value string")
        made[name] = df.selectExpr("*", f"cast(value as {measure.split()[1]}) as {measure.split()[0]}")
    return made


def figures(df):
    return {r.analysis_date: [round(float(v), 7) if v is not None else None for v in r[1:-1]] for r in df.collect()}


def test_reloading_a_date_equals_a_full_rebuild(spark, scratch):
    table = f"{scratch}/moments"
    first = sources(spark, range(40))
    stored = refresh_moments(spark, table, first)
    assert figures(summary_of_moments(stored, AS_OF)) == figures(S.daily_summary(*first.values(), AS_OF))
    # every value changes and day 7 goes, but only two dates are loaded again
    changed = sources(spark, [d for d in range(40) if d != 7], shift=3)
    reloaded = refresh_moments(spark, table, changed, [day(39), day(7)])
    mixed = {name: first[name].where(~first[name].run_date.isin(day(39), day(7))).unionByName(changed[name].where(changed[name].run_date == day(39))) for name in first}
    assert figures(summary_of_moments(reloaded, AS_OF)) == figures(S.daily_summary(*mixed.values(), AS_OF))


def test_moments_of_parts_add_up(spark):
    posts = sources(spark, range(9))["posts"]
    parts = daily_moments(posts.where("id like '%1'"), "posts").unionByName(daily_moments(posts.where("id not like '%1'"), "posts"))
    assert sorted(merged(parts).collect()) == sorted(daily_moments(posts, "posts").collect())


def test_a_stopped_relabelling_goes_on_and_never_mixes(spark, scratch, monkeypatch):
    text = {"posts": ("title", "selftext"), "repos": ("name", "description"), "coins": ("name", "id")}
    made = {}
    for source, (_, spec) in relabel.SOURCES.items():
        rows = [(str(i), day(i % 3), "an LLM agent" if i % 2 else "said", i % 5 == 0) for i in range(20)]
        df = spark.createDataFrame(rows, "id string, run_date date, words string, ai_related boolean")
        have = {"id": "id", "run_date": "run_date", "ai_related": "ai_related", text[source][0]: "words"}
        numbers = {"sentiment_score", "stars", "price_change_24h"}
        made[source] = df.selectExpr(*(have[c] + f" as {c}" if c in have else f"cast(null as {'int' if c in numbers else 'string'}) as {c}" for c in spec.columns))
    write, written = W.write_table, []

    def stops(df, path, partition_col):
        if len(written) == 1:
            df.limit(3).write.parquet(path)  # a table that was left unfinished
            raise RuntimeError("stopped")
        written.append(path)
        write(df, path, partition_col)

    monkeypatch.setattr(W, "write_table", stops)
    with pytest.raises(RuntimeError):
        relabel.relabel_history(spark, made, ["LLM", "agent"], scratch)
    version = f"{scratch}/{[d for d in W.list_dirs(spark, scratch)][0].rsplit('/', 1)[-1]}"
    with pytest.raises(ValueError):
        relabel.relabelled(spark, version)
    monkeypatch.setattr(W, "write_table", lambda df, path, col: (written.append(path), write(df, path, col)))
    assert relabel.relabel_history(spark, made, ["agent", "llm"], scratch) == version
    assert len([p for p in written if "post_snapshots" in p]) == 1
    tables = relabel.relabelled(spark, version)
    changes = relabel.flag_changes(tables["repo_snapshots"], "repos").groupBy().sum().first()
    assert tuple(changes) == (20, 4, 10, 8, 2)
    assert tables["correlation_analysis"].groupBy().sum("github_ai_repos_count").first()[0] == 10
