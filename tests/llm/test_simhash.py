"""SimHash fingerprints and groups against plain Python."""

import random

import xxhash

from quarry.llm import simhash
from quarry.llm.simhash import near_duplicate_groups


def plain_fingerprint(text, shingle=4):
    words, word = [], ""
    for c in (text or "") + " ":
        if c in " \t\n\x0b\x0c\r":
            words, word = (words + [word] if word else words), ""
        else:
            word += c.lower() if "A" <= c <= "Z" else c
    grams = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius=4):
    """{fingerprint: smallest reachable key} from {key: fingerprint}, over all pairs."""
    found = {}
    for start in sorted(prints):
        if start in found:
            continue
        stack, found[start] = [start], start
        while stack:
            a = stack.pop()
            for b in prints:
                if b not in found and (prints[a] ^ prints[b]).bit_count() <= radius:
                    found[b] = start
                    stack.append(b)
    return found


def test_texts_of_any_kind(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["É", "ß x", "Ab\tC"]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([0, 1, 3, 4, 5, 60])))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " \n"), (103, "word " * 20000), (104, rows[7][1]), (104, rows[7][1]), (None, rows[7][1]), (None, "alone here for good")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, fingerprint int, component_id string")
    got = near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    plain = {i: plain_fingerprint(t) for i, t in texts.items() if i is not None}
    groups = plain_groups(plain)
    for r in got:
        if r.doc_id is not None:
            assert r.fingerprint % 2**64 == plain[r.doc_id]
            assert r.component_id == groups[r.doc_id]
    assert sorted(str(r.component_id) for r in got if r.doc_id is None) == sorted(["None", str(groups[7])])


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def cluster(rng, size, flips):
    """Fingerprints that are each a few bits from an earlier one."""
    made = [rng.getrandbits(64)]
    while len(made) < size:
        made.append(rng.choice(made) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, flips))))
    return made


def test_links_join_the_same_components_as_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    prints = {0, 2**64 - 1}
    for size, flips in [(2, 4), (3, 5), (40, 5), (90, 6), (400, 5), (700, 2)]:
        prints |= set(cluster(rng, size, flips))
    prints |= {rng.getrandbits(64) for _ in range(300)}
    as_long = {p: p - 2**64 if p >= 2**63 else p for p in prints}
    table = spark.createDataFrame([(x,) for x in as_long.values()], "print long")
    want = plain_groups({x: p for p, x in as_long.items()})
    for cell in (16_384, 100):
        monkeypatch.setattr(simhash, "CELL", cell)
        groups = simhash.connected_components(simhash.links(table)).collect()
        got = {r.node: r.component for r in groups}
        assert {x: got.get(x, x) for x in want} == want
