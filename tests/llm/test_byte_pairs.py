"""Byte-level BPE against the tiktoken library, and round trips, on made-up texts."""

import os
import random

import pytest
import tiktoken

from tidewater.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def made_up_texts():
    """Prose, runs of one sign, joined words, many scripts, controls and broken-off spaces."""
    rng = random.Random(11)
    texts = [None, "", " ", "  a", "I'll we'LL it's", " \n\n x\t ", "naïve café 東京都に行く Привет 😀👩‍👩‍👧", "\x00\x7f\x85  y", "12 345,67", "<|endoftext|>",
             "a" * 3000, " " * 5000 + "b", "=" * 999, "ab" * 700, "".join(rng.choices("etaoinshr", k=800)), "Ā ā Ă" * 9, "same text", "same text"]
    return texts + ["".join(rng.choices(alphabet, k=300)) for alphabet in ("ab", "aab \n", "the and in 's", "éèaß ", "Ā\U00010000xy ") for _ in range(12)]


@pytest.mark.parametrize("frequent", [0, 1 << 18])
def test_ids_equal_the_library(spark, ranks, monkeypatch, frequent):
    monkeypatch.setattr(byte_pairs, "FREQUENT", frequent)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(ranks)}, special_tokens={})
    texts, own = made_up_texts(), byte_pairs.Vocabulary(spark, ranks)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    coded = own.encoded(docs)
    rows = coded.select("doc_id", "ids", own.decoded(coded.ids).alias("bytes"), own.packed(coded.ids).alias("packed")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text) and bytes(r.bytes) == text.encode()
        assert bytes(r.packed) == b"".join(i.to_bytes(4, "little") for i in r.ids)
    assert own.encoded(docs.limit(0)).count() == 0


def test_each_token_that_is_text_encodes_to_itself(spark, ranks):
    own = byte_pairs.Vocabulary(spark, ranks)
    words = [(i, t.decode()) for i, t in enumerate(ranks) if t.isascii()]
    table = spark.createDataFrame(words, "id int, word string")
    folded = byte_pairs.let(own.joins(), lambda joins: own.folded(table.word, joins))
    assert table.where(folded != byte_pairs.F.expr(f"decode(unhex(lpad(hex(id + {byte_pairs.FIRST}), 8, '0')), 'UTF-32')")).count() == 0


def test_ranks_need_every_byte(spark, ranks):
    with pytest.raises(ValueError, match="without a token"):
        byte_pairs.Vocabulary(spark, ranks[1:])
