import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from motionlake.llm import queries, sequence_packing, source_mix
from tests.llm import plain


@pytest.mark.parametrize("capacity,longest", [(10, 10), (97, 97), (256, 80), (64, 20)])
def test_plan_places_every_item_once_without_gaps(capacity, longest):
    lengths = np.random.default_rng(capacity).integers(1, longest + 1, 3000)
    counts = {int(n): int((lengths == n).sum()) for n in np.unique(lengths)}
    ranks, sequences = defaultdict(list), defaultdict(list)
    for length, rank, number, first, offset in sequence_packing.plan(counts, capacity):
        ranks[length] += range(rank, rank + number)
        for k in range(number):
            sequences[first + k].append((offset, length))
    assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in counts.items()}
    for items in sequences.values():
        at = 0
        for offset, length in sorted(items):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(sequences) <= 1.12 * -(-lengths.sum() // capacity)


def check_packing(rows, texts, capacity=2048):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for doc, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces[doc], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in own] == [(k, s, min(capacity, len(ids) - s)) for k, s in enumerate(range(0, len(ids), capacity))]
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
    for items in sequences.values():
        ends = [0, *(o + n for o, n in sorted(items))]
        assert [o for o, _ in sorted(items)] == ends[:-1] and ends[-1] <= capacity


def test_packed_tokens_equal_the_tokenizers(spark):
    texts = dict(enumerate([*plain.ODD_TEXTS, "Don't stop... now., a.b, É. I'LL \x01 x\x01 <|endoftext|> 1,000.5 'S", "word. " * 5000]))
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, piece int")
    check_packing(sequence_packing.pack_documents(docs, queries.tokenizer_file()).collect(), texts)
    assert sequence_packing.pack_documents(docs.limit(0), queries.tokenizer_file()).count() == 0


def test_added_tokens_keep_their_ids_in_exact_case_only(spark):
    mark = "<|endoftext|>"
    forms = [mark, mark.upper(), f"A{mark}b", f"a{mark}B", f"{mark}{mark.upper()}", f"{mark.upper()}{mark}", f"x{mark}, y. {mark}."]
    texts = dict(enumerate([*forms, *reversed(forms), " ".join(forms)]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    rows = sequence_packing.pack_documents(docs, queries.tokenizer_file()).collect()
    check_packing(rows, texts)
    assert {r.doc_id: r.length for r in rows}[0] == 2


def test_packing_of_whole_tables(spark, data_root):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    check_packing(queries.packed_sequences(spark, f"{data_root}/odd").collect(), texts)


def expected_targets(sizes):
    weights = {s: k % 3 + 1 for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, (s or "").encode())))}
    left, targets = float(sum(sizes.values())), {}
    while True:
        share = left / sum(w for s, w in weights.items() if s not in targets) if len(targets) < len(sizes) else 0
        full = [s for s in sizes if s not in targets and share * weights[s] > 3 * sizes[s]]
        if not full:
            return targets | {s: share * weights[s] for s in sizes if s not in targets}
        for s in full:
            targets[s] = 3.0 * sizes[s]
            left -= targets[s]


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_mixture_meets_targets(spark, data_root, table_set):
    texts = {r.doc_id: r for r in spark.read.parquet(f"{data_root}/{table_set}/documents.parquet").collect()}
    rows = queries.mixture_by_source(spark, f"{data_root}/{table_set}").collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        source = texts[r.doc_id].source
        assert r.size == len(plain.words(texts[r.doc_id].text)) and 0 <= r.taken <= 3 * r.size
        sizes[source] += r.size
        taken[source] += r.taken
        target[source] = r.target
    assert target == pytest.approx(expected_targets(sizes))
    for source in sizes:
        assert abs(taken[source] - target[source]) <= 2 * source_mix.BLOCK_WORDS
    again = queries.mixture_by_source(spark, f"{data_root}/{table_set}").collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in rows)


def test_mixed_texts_hold_the_drawn_words(spark):
    rows = [(i, f"  d{i}w0 " + "\n ".join(f"d{i}w{k}" for k in range(1, 40)), "en", None if i % 7 == 0 else f"s{i % 3}", 5) for i in range(60)]
    rows += [(100, None, None, None, None), (101, "", "en", "s0", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    out = source_mix.mixed_documents(docs, block_words=16).collect()
    texts = {r[0]: r[1] for r in rows}
    copies = defaultdict(int)
    for r in out:
        copies[r.doc_id] += 1
        own = plain.words(r.text)
        assert set(own) <= set(plain.words(texts[r.doc_id])) and len(own) == len(set(own))
        assert r.n_chars is None or r.n_chars == len(r.text)
    assert copies[100] == copies[101] == 1 and max(copies.values()) <= 3
    total = sum(len(plain.words(r.text)) for r in out)
    assert total == pytest.approx(60 * 40, abs=5 * 16)
    assert source_mix.mixed_documents(docs.limit(0)).count() == 0


def test_mixture_does_not_depend_on_the_order_of_rows(spark):
    rows = [(i // 2, "w " * (i % 50), f"s{i % 3}") for i in range(300)]
    plans = []
    for given, parts in ((rows, 1), (rows[::-1], 7)):
        docs = spark.createDataFrame(given, "doc_id long, text string, source string").repartition(parts)
        plans.append(sorted(tuple(r) for r in source_mix.mixture_plan(docs, block_words=16).collect()))
    assert plans[0] == plans[1]


def test_columns_of_any_name_come_through_the_mixture(spark):
    rows = [(i, f"a{i} b{i}", "s", 100 + i, -i, f"k{i}") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long, row long, `key` string")
    out = source_mix.mixed_documents(docs).collect()
    assert sorted(tuple(r) for r in out) == sorted(rows)


def test_blocks_of_very_large_sources_are_drawn_once(spark):
    blocks, words = 10**12, source_mix.BLOCK_WORDS
    targets = spark.createDataFrame([(0, blocks * words, 5000.0 * words)], "number long, source_size long, target double")
    drawn = [r.block for r in source_mix.drawn_blocks(targets).collect()]
    assert len(set(drawn)) == len(drawn) == 5000
    assert 0 <= min(drawn) < blocks / 20 and blocks * 0.95 < max(drawn) < blocks


def test_draws_decide_what_each_shard_holds(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "SHARD_SLOTS", 50)
    docs = spark.createDataFrame([(i, "w " * 160, f"s{i % 3}") for i in range(300)], "doc_id long, text string, source string")
    counts = []
    for seed in (0, 1):
        rows = source_mix.mixed_documents(docs, block_words=16, seed=seed, shard="shard").collect()
        held = defaultdict(lambda: [0, 0, 0])
        for r in rows:
            held[r.shard][int(r.source[1])] += 1
        counts.append(dict(held))
        drawn = source_mix.drawn_blocks(source_mix.source_targets(source_mix.with_sizes(docs)), 16, seed).groupBy("shard", "number").count().collect()
        by_shard = defaultdict(dict)
        for r in drawn:
            by_shard[r.shard][r.number] = r["count"]
        whole = [own for shard, own in by_shard.items() if sum(own.values()) == 50]
        # Sources weigh 1, 2, 3, and shards vary around that.
        assert len(whole) > 30 and len({tuple(sorted(own.items())) for own in whole}) > 10
        assert sum(own[2] for own in whole) / len(whole) == pytest.approx(25, abs=2.5)
    assert counts[0] != counts[1]
