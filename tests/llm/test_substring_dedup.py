import hashlib
import random

import pyarrow as pa
import pytest

from motionlake.llm import queries, substring_dedup
from tests.llm import plain


def expected(texts, size=13):
    """What every window's first document leaves of each text."""
    first = {}
    for doc in sorted(texts):
        own = plain.words(texts[doc])
        for i in range(len(own) - size + 1):
            first.setdefault(tuple(own[i : i + size]), doc)
    out = {}
    for doc, text in texts.items():
        own = plain.words(text)
        gone = {k for i in range(len(own) - size + 1) if first[tuple(own[i : i + size])] < doc for k in range(i, i + size)}
        out[doc] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return out


def made_up_texts():
    """Few distinct words, long runs, shared passages of 10 to 40 words, copies."""
    rng = random.Random(11)
    passages = [[f"p{rng.randrange(9)}" if rng.random() < 0.7 else "r" for _ in range(rng.randint(10, 40))] for _ in range(30)]
    texts = dict(enumerate(plain.ODD_TEXTS))
    for doc in range(100, 260):
        own = []
        for _ in range(rng.randint(1, 5)):
            own += rng.choice(passages) if rng.random() < 0.6 else rng.choices(["a", "b", "r"], k=rng.randint(1, 30))
            own += ["r"] * rng.choice([0, 0, 12, 13, 25])
        texts[doc] = " ".join(own)
    return texts


@pytest.mark.parametrize("chunk_bytes", [4000, 16 << 20])
def test_repeats_of_every_kind(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(substring_dedup, "CHUNK_BYTES", chunk_bytes)
    texts = made_up_texts()
    rows = spark.createDataFrame([(d, t, 0) for d, t in texts.items()], "doc_id long, text string, chunk int")
    out = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substring_dedup.remove_repeats(rows).collect()}
    assert out == expected(texts)
    assert substring_dedup.remove_repeats(rows.limit(0)).count() == 0


def test_symbols_find_the_repeats(monkeypatch):
    """Without symbols no repeat is found but in windows of one or two runs."""
    passage = " ".join(f"w{i}" for i in range(20))
    chunk = pa.table({"chunk": [0, 0, 0], "doc_id": [1, 2, 3], "text": [passage, "x " + passage, "r " * 14]})
    removed = lambda: substring_dedup._removed(chunk, substring_dedup._mail([])).column("n_removed").to_pylist()
    assert removed() == [0, 20, 0]
    monkeypatch.setattr(substring_dedup, "parse", lambda name, wall: [])
    assert removed() == [0, 0, 0]


def test_whole_tables(spark, data_root, monkeypatch):
    monkeypatch.setattr(substring_dedup, "CHUNK_BYTES", 300_000)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    want = expected(texts)
    for r in queries.documents_without_repeats(spark, f"{data_root}/sf0.01").collect():
        n_words, n_removed, kept = want.pop(r.doc_id)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (n_words, n_removed, hashlib.sha256(kept.encode()).hexdigest())
    assert not want
