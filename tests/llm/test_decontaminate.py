import random

from tests.llm.rows import made_up_text
from tidegraph.llm.decontaminate import aligned, find_leaks, without_leaks

# Made-up questions.
ITEM = "A train leaves Paris at 9 and travels 120 km to Lyon before the driver from Paris rests for 30 minutes in the shade"
OTHER = "A train leaves Rome at 7 and travels 300 miles to Turin before the driver from Rome rests for 15 minutes in the shade"
MIXED = OTHER.replace("from Rome", "from Milan")


def test_templates_and_slot_consistency(spark):
    rng = random.Random(8)
    noise = lambda: made_up_text(rng, 60)
    plain = made_up_text(rng, 30)
    changed = plain.split()
    changed[3], changed[17] = "other", "words"
    half = " ".join(plain.split()[:14])
    rows = [(1, f"{noise()} {ITEM} {noise()}"), (2, f"{noise()}. {OTHER}. {noise()}"), (3, f"{noise()}. {MIXED}"), (4, noise()),
            (5, None), (6, ""), (7, f"x {plain}"), (8, f"{' '.join(changed)} {noise()}"), (9, f"{noise()} {half}"), (10, ITEM + " " + ITEM),
            (11, (noise() + " ") * 300 + plain)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, ITEM), (2, plain), (3, None), (4, "too short"), (5, ""), (1, ITEM)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in find_leaks(docs, items).collect()}
    assert set(got) == {(1, 1), (2, 1), (10, 1), (7, 2), (8, 2), (11, 2)}
    assert got[1, 1]["changed_slots"] == 0 and got[1, 1]["position"] == 60 and got[2, 1]["changed_slots"] > 3
    assert got[10, 1]["position"] == 0 and got[8, 2]["similarity"] == 28 / 30
    assert sorted(r["doc_id"] for r in without_leaks(docs, items).collect()) == [3, 4, 5, 6, 9]
    assert find_leaks(docs.limit(0), items).count() == 0 and find_leaks(docs, items.limit(0)).count() == 0


def test_values_of_other_lengths_and_added_or_missing_words(spark):
    rng = random.Random(9)
    noise = lambda: made_up_text(rng, 40)
    longer = ITEM.replace("Paris", "New York").replace("120 km", "1 200 km").replace("Lyon", "Salt Lake City")
    plain = made_up_text(rng, 24).split()
    texts = [longer, ITEM.replace("and travels", "and then travels"), ITEM.replace("before the", "before"),
             " ".join(plain[:12] + ["added"] + plain[12:]), " ".join(plain[:11] + plain[12:]),
             longer.replace("from New York", "from Old York"), " ".join(plain[:12] + noise().split()[:9] + plain[12:]),
             "we saw Anna Maria Berta Clara Dora there", "we saw Anna Maria Berta Clara Emma there"]
    docs = spark.createDataFrame([(i, f"{noise()} {text} {noise()}") for i, text in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, ITEM), (2, " ".join(plain)), (3, "Anna Maria Berta Clara Dora")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in find_leaks(docs, items).collect()}
    assert set(got) == {(0, 1), (1, 1), (2, 1), (3, 2), (4, 2), (7, 3)}
    assert got[0, 1]["similarity"] == 1 and got[0, 1]["changed_slots"] == 3 and got[0, 1]["position"] == 40
    assert got[3, 2]["similarity"] == 24 / 25 and got[4, 2]["similarity"] == 23 / 24


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = row[:]
        for j, y in enumerate(b):
            row[j + 1] = last[j] + 1 if x == y else max(last[j + 1], row[j])
    return row[-1]


def test_alignment_matches_brute_force(spark):
    rng = random.Random(10)
    words = lambda n: [rng.choice("abcdef") for _ in range(n)]
    rows = [(words(rng.randint(1, 9)), words(rng.randint(0, 14))) for _ in range(150)]
    as_slots = lambda text: [(w, w, i) for i, w in enumerate(text)]
    slot = "array<struct<word:string,value:string,at:int>>"
    texts = spark.createDataFrame([(as_slots(a), [None] * 20 + as_slots(b), 20) for a, b in rows], f"asked {slot}, part {slot}, slack int")
    for (asked, part), got in zip(rows, texts.select(aligned("part", "asked", "slack").alias("pairs")).collect()):
        assert len(got["pairs"]) == longest_common(asked, part)
        assert all(asked[p["i"]] == part[p["j"] - 20] for p in got["pairs"])
        assert all(p["i"] < q["i"] and p["j"] < q["j"] for p, q in zip(got["pairs"], got["pairs"][1:]))


def test_short_and_very_long_items(spark):
    rng = random.Random(11)
    long = made_up_text(rng, 1000)
    docs = spark.createDataFrame([(1, "Tell me who wrote Hamlet?"), (2, "so what is 12 + 7 ?"), (3, "who wrote it"), (4, f"x y {long} z"), (5, "yes")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "Who wrote Hamlet ?"), (2, "What is 12 + 7 ?"), (3, long), (4, "yes")], "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"], r["position"]) for r in find_leaks(docs, items).collect()) == [(1, 1, 2), (2, 2, 1), (4, 3, 2)]
