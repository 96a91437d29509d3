import base64
import random
import re

from tests.llm.rows import made_up_text, odd_documents
from tidegraph.llm.quality import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    duplicates = sum(line in lines[:i] for i, line in enumerate(lines))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), duplicates, len(repeated), failed)


def test_statistics_match_brute_force(spark):
    rows = [r for r in odd_documents() if len(r[1] or "") < 20_000]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, kept int")
    got = {r["doc_id"]: r for r in quality_rules(docs).collect()}
    assert len(got) == len(rows)
    for doc, text in rows:
        assert tuple(got[doc])[1:7] == expected(text), text
        assert not (got[doc]["base_failed"] and got[doc]["kept"])


def test_bands_reject_repetition_and_noise(spark):
    rng = random.Random(5)
    prose = made_up_text(rng, 3000)
    noise = " ".join("".join(rng.choices([chr(c) for c in range(0x100, 0x2000)], k=8)) for _ in range(600))
    period = made_up_text(rng, 40)
    repetitive = " ".join(f"{i} {period}" for i in range(100))
    rows = [(1, prose), (2, noise), (3, repetitive)]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {1: True, 2: False, 3: False}


def test_bands_reject_encoded_and_partly_repetitive_texts(spark):
    """Random bytes and repeated passages, made up for the test, that the word rules let through."""
    rng = random.Random(6)
    in_words = lambda text, size: " ".join(text[i:i + 8] for i in range(0, size, 8))
    encoded = lambda size: in_words(base64.b64encode(rng.randbytes(size)).decode(), size)
    passage = made_up_text(rng, 25)
    bad = [encoded(size) for size in (500, 800, 4_000, 9_000, 40_000)]
    bad += [in_words(rng.randbytes(size).hex(), size) for size in (4_000, 9_000, 40_000)]
    bad += [made_up_text(rng, n) + f" {passage}" * (n * 4 // 5 // 25) for n in (800, 2_000, 6_000)]
    bad += [made_up_text(rng, 6_000) + " " + encoded(18_000)]
    good = [made_up_text(rng, n) for n in (60, 200, 700, 6_000)] + [made_up_text(rng, 1_000)[:4_100]]
    rows = [(i, text) for i, text in enumerate(bad + good)]
    got = {r["doc_id"]: r for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any(r["base_failed"] for r in got.values())
    assert [got[i]["kept"] for i, _ in rows] == [False] * len(bad) + [True] * len(good)


def test_empty_table(spark):
    assert quality_rules(spark.createDataFrame([], "doc_id long, text string")).count() == 0
