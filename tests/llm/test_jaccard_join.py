import random

import pytest
from pyspark.sql import functions as F

from motionlake.llm import components, jaccard_join, queries
from tests.llm import plain


def plain_set(text, n):
    own = plain.words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(own[i : i + n]) for i in range(max(1, len(own) - n + 1))} if own else set()


def expected(texts, how):
    sets = {d: plain_set(t, how.shingle) for d, t in texts.items()}
    root = {d: d for d in texts}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted((d for d in texts if sets[d]), key=lambda d: len(sets[d]))
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if len(sets[b]) * how.percent > 100 * len(sets[a]):
                break
            common = len(sets[a] & sets[b])
            if 100 * common >= how.percent * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: (len(sets[d]), find(d)) for d in texts}


@pytest.mark.parametrize("shingle,percent,task", [(3, 90, 1 << 21), (5, 80, 1 << 21), (1, 60, 1 << 21), (3, 90, 900), (1, 60, 400)])
def test_chains_of_edited_copies(spark, monkeypatch, shingle, percent, task):
    """Made-up documents: families of copies with more and more edits, and passages that unrelated documents share.

    With small tasks, most blocks are compared in parts."""
    monkeypatch.setattr(jaccard_join, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(jaccard_join, "TASK_SHINGLES", task)
    rng = random.Random(percent)
    texts = dict(enumerate(plain.ODD_TEXTS))
    common = [[f"c{k}w{i}" for i in range(40)] for k in range(3)]
    for family in range(25):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([2, 4, 8, 15, 30, 60, 120, 300]))]
        for _ in range(rng.choice([1, 2, 12, 30])):
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                base[rng.randrange(len(base))] = f"e{rng.randrange(9999)}"
            texts[len(texts)] = " ".join(base).replace("w1", "W1" if rng.random() < 0.5 else "w1")
        for k in range(4):
            texts[len(texts)] = " ".join(common[k % 3] + [f"u{rng.randrange(99999)}" for _ in range(rng.randint(1, 12))])
    how = jaccard_join.Similar(shingle, percent)
    rows = spark.createDataFrame([(d, t, 0) for d, t in texts.items()], "doc_id long, text string, size int")
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(rows, how).collect()}
    assert out == expected(texts, how)


def test_whole_table(spark, data_root):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.near_duplicate_groups(spark, f"{data_root}/sf0.01").collect()}
    assert out == expected(texts, jaccard_join.Similar(3, 90))


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, k) for k in range(101, 130)] + [(200, 200), (7, 60), (61, 60)]
    out = dict(tuple(r) for r in components.connected_components(spark.createDataFrame(edges, "u long, v long")).collect())
    assert out == {**dict.fromkeys([*range(51), 60, 61], 0), **dict.fromkeys(range(100, 130), 100)}
    assert components.connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_documents_without_copies_are_spread_over_tasks(spark):
    texts = {i: " ".join(f"w{i}x{k}" for k in range(12)) for i in range(400)}
    texts |= {400: texts[0], 401: texts[1] + " more"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    plain_joins = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in plain_joins}
    try:
        for k, v in plain_joins.items():
            spark.conf.set(k, v)
        rows = jaccard_join.similar_groups(docs).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    groups = expected(texts, jaccard_join.Similar())
    assert {r.doc_id: r.component_id for r in rows} == {d: component for d, (_, component) in groups.items()}
    tasks = [r.task for r in rows]
    assert max(map(tasks.count, set(tasks))) < len(rows) / 3
