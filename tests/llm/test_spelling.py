import random

from tidegraph.llm.spelling import count_words, letter_runs, near_words, spelling_variants


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def expected(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    rows = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return rows


def made_up_counts(rng, least):
    stems = ["".join(rng.choices("abé", k=rng.randint(least, least + 5))) for _ in range(120)]
    stems += ["a" * k for k in range(least, 12)] + ["b" * 5000 + c + "a" * 5000 for c in ("", "a", "b", "c")]
    return {w: rng.choice([2, 3, 20, 30, 400, 5000]) for w in stems}


def test_matches_brute_force(spark):
    for seed, least in ((1, 1), (3, 7)):
        counts = made_up_counts(random.Random(seed), least)
        words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, root string")
        got = {r["word"]: tuple(r)[1:] for r in spelling_variants(words).collect()}
        assert got == expected(counts)


def test_no_words_and_odd_words(spark):
    schema = "word string, n long"
    assert spelling_variants(spark.createDataFrame([], schema)).count() == 0
    rows = spelling_variants(spark.createDataFrame([(None, 3), ("", 4), ("a", 5)], schema)).collect()
    assert {r["word"]: r["n_near"] for r in rows} == {None: 0, "": 0, "a": 0}
    assert near_words(spark.createDataFrame([("ab", 1), ("ab", 1), ("abc", 1)], schema)).count() == 2


def test_runs_and_counts(spark):
    docs = spark.createDataFrame([(1, "École-ÉCOLE School's school œuf 3x", "y"), (2, None, "y"), (3, "", "y")],
                                 "doc_id long, text string, word string")
    words = [r["word"] for r in letter_runs(docs).collect()]
    assert words == ["École", "École", "school", "s", "school", "uf", "x"]
    assert {(r["word"], r["n"]) for r in count_words(letter_runs(docs), 5, 2).collect()} == {("École", 2), ("school", 2)}
