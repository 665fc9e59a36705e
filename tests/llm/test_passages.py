"""Repeated passages against a version that looks at every window of made-up texts."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tidewater.llm import passages

N = passages.LENGTH


def made_up_texts():
    """Unique, copied, overlapping, periodic, short and multi-byte texts."""
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choices("abcdefgh é\n", k=n))
    shared, long = noise(900), noise(3000)
    edited = long[:1100] + "#" + long[1101:1490] + "#" + long[1491:]
    return [None, "", noise(399), noise(5000), shared, shared, noise(300) + shared[100:620] + noise(250), shared[:405] + noise(700),
            noise(50) + shared[480:], long, edited, noise(77) + edited[900:1600], "ab" * 700, "x" * 401, "x" * 400, "y" * 400,
            noise(500) * 3, noise(200) + "ab" * 230 + noise(10)]


def removed(texts):
    """Bytes of each text to remove, by counting all windows of the corpus."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + N] for b in raw for i in range(len(b) - N + 1))
    for b in raw:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - N + 1):
            if seen[b[i:i + N]] > 1:
                gone[i:i + N] = True
        kept = bytes(c for c, g in zip(b, gone, strict=True) if not g)
        runs = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        yield len(b), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()


def test_every_repeated_byte_is_found(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), r.kept_sha256) for r in passages.repeated_passages(docs).collect()}
    assert got == dict(enumerate(removed(texts)))
    assert passages.repeated_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("piece", [passages.PIECE, 700])
def test_blocks_cover_every_window(monkeypatch, piece):
    monkeypatch.setattr(passages, "PIECE", piece)
    raw = np.random.default_rng(1).integers(97, 100, 3000).astype(np.uint8)
    for size in passages.BLOCKS:
        covered = Counter(i for b in passages.blocks(raw, size) for f, t in zip(b[1], b[2], strict=True) for i in range(f, t + 1))
        assert covered == Counter(range(len(raw) - N + 1))
