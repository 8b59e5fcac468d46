import re

from corpus_rows import documents, found, prose
from xxhash import xxh64

from tidewatch.llm.simhash import keep_first_copies, links, near_copies
from tidewatch.operators.components import connected_components


def plain_fingerprint(text):
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(fold))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, bits):
    """The smallest id that each id reaches, by comparing all pairs."""
    least = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_groups_equal_all_pairs(spark):
    long = prose(9, 900)
    texts = [None, "", " \n", "One", "one", "one two", "A b c", "a B c d", *(long.replace(" ", f" w{i} ", 1) for i in range(12)), long, long]
    texts += [prose(i, 40) for i in range(20)]
    docs = documents(spark, texts, clashing=True)
    rows = found(near_copies(docs))
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % (1 << 64) for i, r in rows.items()} == prints
    least = groups(prints, 3)
    assert {i: r.component_id for i, r in rows.items()} == least
    kept = keep_first_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(least.values())
    assert near_copies(docs.limit(0)).count() == 0


def test_every_near_pair_is_found_once_or_more(spark):
    base = 0x0123456789ABCDEF
    flips = [(), (0,), (63,), (31, 32), (0, 1, 2), (61, 62, 63), (0, 31, 63), (5, 6, 7, 8), (30, 31, 32, 33)]
    prints = [base ^ sum(1 << b for b in f) for f in flips]
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    nodes = spark.createDataFrame(signed, "fingerprint long")
    for bits in (1, 2, 3, 5):
        pairs = {frozenset((r.f0 % (1 << 64), r.f1 % (1 << 64))) for r in links(nodes, bits).collect()}
        assert pairs == {frozenset((a, b)) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= bits}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)]
    edges = spark.createDataFrame(chain + star + [(5, 5), (None, 3), (140, 100), (7, 200)], "a long, b long")
    rows = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    assert rows == {**{i: 100 for i in range(100, 141)}, 7: 7, **{i: 7 for i in range(200, 260)}}


def test_copies_are_removed_by_row(spark):
    one, other, alone, last = prose(1, 80), prose(2, 80), prose(3, 80), prose(4, 80)
    rows = [(1, one), (2, one), (2, other), (3, alone), (3, alone), (None, last), (None, last), (None, one), (None, prose(5, 80))]
    docs = spark.createDataFrame([r + ("x", 0) for r in rows], "doc_id long, text string, place string, rows int")
    kept = keep_first_copies(docs)
    assert kept.columns == docs.columns
    want = [(1, one), (2, other), (3, alone), (None, last), (None, prose(5, 80))]
    assert sorted((r[:2] for r in kept.collect()), key=repr) == sorted(want, key=repr)
