import os
import random

import numpy as np
import pytest
import sentencepiece

from blockwatch.llm.pieces import piece_ids, piece_model, piece_text

# Made-up scraps: letters, digits and signs in several scripts, blanks, control characters and texts that look like pieces.
SCRAPS = [" ", "  ", " " * 20, "a", "b", "e", "s", "t", "ing", "th", "aa", "\n", "\t", "é", "中", "文", "ё", "▁", "😀", "ﬁ", "<s>", "</s>", "<0x41>", "\x00", "==", "0", "1", "‍"]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def assert_like_library(texts, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids, sizes = piece_model(model).encode(texts)
    rows = np.split(ids, np.cumsum(sizes)[:-1]) if texts else []
    for text, row in zip(texts, rows, strict=True):
        wanted = library.encode(text, add_bos=True, add_eos=True)
        assert row.tolist() == wanted
        assert piece_model(model).decode(row) == library.decode(wanted)


def test_equals_the_library_on_mixed_texts(model):
    draw = random.Random(1)
    assert_like_library(["".join(draw.choices(SCRAPS, k=draw.randrange(60))) for _ in range(3000)], model)


def test_equals_the_library_on_runs_and_long_words(model):
    draw = random.Random(2)
    runs = [c * n for c in (" ", "a", "-", "=", "ab") for n in range(1, 300, 7)]
    assert_like_library([*runs, " " * 30_000, "=" * 5000 + " x", "".join(draw.choices("abcdefgh", k=20_000)), "word " * 100_000], model)


def test_no_texts(model):
    assert_like_library([], model)
    assert_like_library(["", ""], model)


def test_decodes_broken_characters_like_the_library(model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    first = library.piece_to_id("<0x00>")
    for data in (b"\xe4\xb8", b"\xff\xfe", b"a\xe4b", b"\xf0\x9f\x98\x80\x80"):
        ids = [first + b for b in data]
        assert piece_model(model).decode(np.array(ids)) == library.decode(ids)


def test_columns(spark, model):
    texts = ["one two", None, "", "x" * 1000]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] * 2, "doc_id int, text string, ids string")
    coded = rows.select("doc_id", "text", piece_ids(rows.text, model).alias("ids"))
    got = coded.select("doc_id", "text", "ids", piece_text(coded.ids, model).alias("back")).collect()
    assert len(got) == 8 and all(r.back == (r.text or "") and r.ids[0] == 1 and r.ids[-1] == 2 for r in got)
    assert coded.where("false").count() == 0
