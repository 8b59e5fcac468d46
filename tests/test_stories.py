import datetime as dt
import random
import re

from tidewatch.operators import stories
from tidewatch.operators.stories import reposted


def plain_stories(rows):
    """Stories by comparing all pairs of posts."""
    posts = {r[0]: r for r in rows}
    words = {i: set(re.findall(r"[^\W_]+(?:'[^\W_]*)*", (r[2] or "").lower())) for i, r in posts.items()}
    story = {i: i for i in posts}
    for a in posts:
        for b in posts:
            if words[a] and words[b] and 10 * len(words[a] & words[b]) >= 7 * len(words[a] | words[b]) and story[a] != story[b]:
                old, new = story[a], story[b]
                story = {i: new if s == old else s for i, s in story.items()}
    found = {}
    for s in set(story.values()):
        mine = [posts[i] for i in posts if story[i] == s]
        if len(mine) > 1:
            first = min(mine, key=lambda r: (r[1], r[0]))[0]
            found |= {r[0]: (first, len(mine), len({r[3] for r in mine})) for r in mine}
    return found


def test_stories_equal_all_pairs(spark):
    draw = random.Random(6)
    start = dt.datetime(2026, 12, 1)
    common = ["the", "new", "ai", "model"]
    rows = []
    for n in range(40):
        title = [draw.choice(common) for _ in range(draw.randrange(3))] + [f"w{draw.randrange(60)}" for _ in range(draw.randrange(1, 9))]
        for copy in range(draw.choice([1, 1, 2, 5])):
            words = [w.upper() if draw.random() < 0.2 else w for w in title if draw.random() < 0.93] + ["extra"] * (draw.random() < 0.3)
            draw.shuffle(words)
            rows.append((f"p{n}-{copy}", start + dt.timedelta(hours=draw.randrange(50)), draw.choice([" ", ", ", "! "]).join(words), f"c{copy % 3}"))
    rows += [("x1", start, None, "c"), ("x2", start, "", "c"), ("x3", start, "...", "c"), ("x4", start, "!!!", "c")]
    posts = spark.createDataFrame(rows + rows[:5], "id string, created_utc timestamp_ntz, title string, subreddit string")
    got = {r.id: (r.story_id, r.story_posts, r.story_communities) for r in reposted(posts).collect()}
    assert got == plain_stories(rows)
    assert len({s for s, _, _ in got.values()}) > 5
    assert reposted(posts.limit(0)).count() == 0


def test_compared_titles_grow_with_the_titles(spark, monkeypatch):
    """A fixed vocabulary, and one title in very many variants."""
    compared = []
    matches = stories._matches

    def counted(pairs, *args):
        compared.append(pairs.distinct().count())
        return matches(pairs, *args)

    monkeypatch.setattr(stories, "_matches", counted)
    draw = random.Random(3)
    start = dt.datetime(2026, 12, 1)
    titles = [" ".join(draw.sample([f"w{i}" for i in range(200)], 10)) for _ in range(1500)]
    titles += [f"daily thread for all your questions about models and tools {n}" for n in range(1500)]
    rows = [(f"p{n:04}", start + dt.timedelta(minutes=n), title, "c") for n, title in enumerate(titles)]
    posts = spark.createDataFrame(rows, "id string, created_utc timestamp_ntz, title string, subreddit string")
    got = {r.id: (r.story_id, r.story_posts) for r in reposted(posts).collect()}
    assert {i: s for i, s in got.items() if i >= "p1500"} == {f"p{n}": ("p1500", 1500) for n in range(1500, 3000)}
    assert sum(compared) < 5 * len(rows)
