import random
import re

import numpy as np
import xxhash

from tests.llm.rows import made_up_text, odd_documents
from tidegraph.llm.components import connected_components
from tidegraph.llm.simhash import bucket_links, near_duplicates, within


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(links, nodes):
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def test_matches_brute_force(spark):
    rng = random.Random(3)
    rows = odd_documents()
    for i in range(60):  # near copies of a long text, each with a few words changed
        words = made_up_text(random.Random(9), 400).split()
        for _ in range(i % 7):
            words[rng.randrange(400)] = "new"
        rows.append((1000 + i, " ".join(words)))
    rng.shuffle(rows)
    prints = {doc: slow_fingerprint(text) for doc, text in rows}
    links = [(a, b) for a in prints for b in prints if a < b and bin(prints[a] ^ prints[b]).count("1") <= 4]
    want = slow_components(links, prints)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, print string")
    got = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert {d: r["fingerprint"] for d, r in got.items()} == {d: f"{p:016x}" for d, p in prints.items()}
    assert {d: r["component_id"] for d, r in got.items()} == want
    assert near_duplicates(docs.limit(0)).count() == 0


def test_counters_match_popcount():
    rng = np.random.default_rng(0)
    values = rng.integers(-2**63, 2**63 - 1, 3000) & rng.integers(-2**63, 2**63 - 1, 3000) & rng.integers(-2**63, 2**63 - 1, 3000)
    values[:200] = 1 << rng.integers(0, 62, 200)
    counts = np.array([bin(int(v) & (2**64 - 1)).count("1") for v in values])
    for radius in (0, 1, 3, 4, 8):
        assert (within(values, radius) == (counts <= radius)).all()


def test_bucket_links_connect_the_same_groups():
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 2**62, 12)
    prints = np.unique(np.concatenate([s ^ (1 << rng.integers(0, 60, 40)) ^ (1 << rng.integers(0, 60, 40)) for s in seeds]))
    keys = np.sort(rng.integers(0, 3, len(prints)))
    a, b = bucket_links(keys, prints, 3)
    assert len(a) < len(prints)
    pairs = [(int(x), int(y)) for i, x in enumerate(prints) for j, y in enumerate(prints)
             if i < j and keys[i] == keys[j] and bin(int(x ^ y)).count("1") <= 3]
    assert slow_components(zip(a.tolist(), b.tolist()), prints.tolist()) == slow_components(pairs, prints.tolist()) or \
        groups(slow_components(list(zip(a.tolist(), b.tolist())), prints.tolist())) == groups(slow_components(pairs, prints.tolist()))


def groups(name):
    out = {}
    for node, root in name.items():
        out.setdefault(root, set()).add(node)
    return sorted(map(sorted, out.values()))


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(1, 50)] + [(200, 200), (None, 3)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    rng.shuffle(edges)
    real = [(a, b) for a, b in edges if a is not None and a != b]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == slow_components(real, {n for e in real for n in e})
