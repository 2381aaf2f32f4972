import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from motionlake.llm import queries, token_alignment
from tests.llm import plain


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def whole_groups(texts, files):
    """Each text's groups, from both tokenizers' ids of the whole text."""
    a, b, byte = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1]), token_alignment._byte_of()
    a.encode_special_tokens = True
    for text in texts:
        x = a.encode(f" {text or ''}", add_special_tokens=False).ids if text else []
        y = b.encode(text) if text else []
        spelled = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
        xs, ys = [bytes(byte[c] for c in a.id_to_token(i)) for i in x], [spelled(i) for i in y]
        if not text or not b"".join(xs) == b"".join(ys) == f" {text}".encode():
            yield []
            continue
        ends = []
        for own in (xs, ys):
            at, out = 0, []
            for t in own:
                at += len(t)
                out.append(at)
            ends.append(out)
        cuts, groups, i, j = sorted(set(ends[0]) & set(ends[1])), [], 0, 0
        for cut in cuts:
            i2, j2 = ends[0].index(cut, i) + 1, ends[1].index(cut, j) + 1
            groups.append((x[i:i2], y[j:j2]))
            i, j = i2, j2
        yield groups


def expected(texts, files):
    links, held, pairs, rows = [], defaultdict(int), Counter(), []
    all_groups = list(whole_groups(texts, files))
    for groups in all_groups:
        own = Counter((a, b) for xs, ys in groups for a in xs for b in ys)
        links.append(own)
        pairs.update(own)
        for p in own:
            held[p] += 1
    top = defaultdict(int)
    for (a, _), n in held.items():
        top[a] = max(top[a], n)
    for k, (groups, own) in enumerate(zip(all_groups, links, strict=True)):
        said = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
        n_a, n_b = sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups)
        best = sum(n for p, n in own.items() if held[p] == top[p[0]])
        rows.append((k, n_a, n_b, len(groups), sum(own.values()), said, best, sum(n * held[p] for p, n in own.items())))
    return rows, sorted((a, b, n, pairs[a, b], n == top[a]) for (a, b), n in held.items())


def invented_texts():
    """Texts made up for the test: all kinds of white space, control strings, scripts, and groups of many tokens."""
    rng = random.Random(5)
    parts = ["the", "house", "Éric's", "\n", " ", "  ", "\t", "<|endoftext|>", "</s>", "漢字かな", " ", "!\x1c?", "3.14", "\r\n", "　", "Ａ①", "🙂", "don't", "xyzzyx", "\x85"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(1, 40))) for _ in range(300)]
    return [*texts, *plain.ODD_TEXTS, "has ▁ inside", "▁", " ", "a ", "\n", "ẛ̣" * 50, "힣" * 300, "ab" * 3000, "༼" * 100, "x\x00y"]


@pytest.mark.parametrize("slice_documents", [40, 1 << 16])
def test_alignments_equal_brute_force(spark, files, monkeypatch, slice_documents):
    monkeypatch.setattr(token_alignment, "SLICE_DOCUMENTS", slice_documents)
    texts = invented_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(3)
    documents, pairs = token_alignment.align_tokens(docs, *files)
    rows, expected_pairs = expected(texts, files)
    found = sorted(map(tuple, documents.collect()))
    for r, e in zip(found, rows, strict=True):
        assert r == e, texts[e[0]]
    assert sorted(map(tuple, pairs.collect())) == expected_pairs


def test_groups_too_large_to_list(files, monkeypatch):
    aligner = token_alignment.Aligner(*files)
    texts = invented_texts()[-8:]
    listed = aligner.words([t or "" for t in texts])
    monkeypatch.setattr(token_alignment, "_LISTED_LINKS", 1)
    other = token_alignment.Aligner(*files)
    counted = other.words([t or "" for t in texts])
    assert [x.tolist() for x in listed] == [x.tolist() for x in counted]
    for w in range(len(aligner.groups)):
        totals = []
        for own in (aligner, other):
            sums = Counter()
            for p, n in zip(own.pair[own.first[w] : own.first[w + 1]].tolist(), own.times[own.first[w] : own.first[w + 1]].tolist(), strict=True):
                sums[p] += n
            totals.append(sums)
        assert totals[0] == totals[1]


def test_no_documents(spark, files):
    documents, pairs = token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert documents.count() == pairs.count() == 0


def test_aligned_documents(spark, data_root, files):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").orderBy("doc_id").collect()
    rows, _ = expected([r.text for r in docs], files)
    digest = lambda said: hashlib.sha256(said.encode()).hexdigest() if said else ""
    want = [(docs[k].doc_id, *counts, best, total, digest(said)) for k, *counts, said, best, total in rows]
    assert sorted(map(tuple, queries.aligned_tokens(spark, f"{data_root}/odd").collect())) == want
