import os
import random

import pytest
import sentencepiece

from tests.llm.rows import odd_documents
from tidegraph.llm.pieces import MODEL_FILE, PieceModel, decode_pieces, encode_texts


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def test_same_ids_as_the_library_and_exact_round_trip(spark, model):
    rng = random.Random(6)
    rows = odd_documents() + [(500 + i, "".join(rng.choices("abcdeinorst  TE.,1\né世①", k=80))) for i in range(300)]
    rows += [(900 + i, " ".join(rng.choices(model.pieces[259:20_000], k=15)).replace("▁", " ")) for i in range(300)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, exact int")
    encoded = encode_texts(docs, model)
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    texts = dict(rows)
    got = encoded.collect()
    assert len(got) == len(rows) and all(r["exact"] for r in got)
    for r in got:
        assert r["piece_ids"] == library.encode(texts[r["doc_id"]] or "")
    assert {r["doc_id"]: r["text"] for r in decode_pieces(encoded, model).collect()} == {d: t or "" for d, t in rows}
    assert encode_texts(docs.limit(0), model).count() == 0


def test_marker_character_reads_as_a_space(spark, model):
    docs = spark.createDataFrame([(1, "a▁b")], "doc_id long, text string")
    assert not encode_texts(docs, model).first()["exact"]
    assert decode_pieces(encode_texts(docs, model), model).first()["text"] == "a b"
