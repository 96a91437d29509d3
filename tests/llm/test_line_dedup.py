import random
import re

from tests.llm.rows import made_up_text
from tidegraph.llm.line_dedup import drop_repeated_lines


def slow(rows, similarity=0.8):
    lines = [(doc, i, frozenset(w for w in re.split(r"[\x20\x09-\x0D]+", line.lower()) if w))
             for doc, text in sorted(r for r in rows if r[1] is not None) for i, line in enumerate(text.split("\n"))]
    gone = {(d, i) for k, (d, i, words) in enumerate(lines) if words
            and any(o and len(words & o) >= similarity * len(words | o) - 1e-9 for _, _, o in lines[:k])}
    return {doc: None if text is None else "\n".join(line for i, line in enumerate(text.split("\n")) if (doc, i) not in gone)
            for doc, text in rows}


def test_matches_brute_force(spark):
    rng = random.Random(4)
    pool = [made_up_text(rng, rng.randint(1, 40)) for _ in range(60)]
    rows = [(1, None), (2, ""), (3, "\n\n"), (4, "a b c d e " * 3000)]
    for doc in range(10, 130):
        lines = []
        for _ in range(rng.randint(1, 8)):
            words = rng.choice(pool).split()
            for _ in range(rng.choice([0, 0, 1, 1, 2, 5])):
                words[rng.randrange(len(words))] = rng.choice(["new", "BA", "", made_up_text(rng, 1)])
            rng.shuffle(words) if rng.random() < 0.1 else None
            lines.append(" ".join(words))
        rows.append((doc, "\n".join(lines)))
    docs = spark.createDataFrame([(*r, "x", 7) for r in rows], "doc_id long, text string, removed string, removed_lines int").repartition(4)
    got = drop_repeated_lines(docs).collect()
    want = slow(rows)
    assert {r["doc_id"]: r["text"] for r in got} == want and len(got) == len(rows)
    assert sum(r["removed_lines"] for r in got) > 100 and {r["removed"] for r in got} == {"x"}
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_are_removed_too(spark):
    rows = [(1, "All rights reserved.\nMenu\na b c d"), (2, "all rights  reserved.\n\nall rights\nmenu"), (3, "a b c d e\nx x y x\ny x\n\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in drop_repeated_lines(docs).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("\nall rights", 2), 3: ("x x y x\n\n", 2)}
