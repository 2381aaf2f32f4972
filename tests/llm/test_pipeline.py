from collections import defaultdict

import corpus_pipeline
from motionlake.llm import jaccard_join, queries
from tests.llm import plain
from tests.llm.test_jaccard_join import expected


def test_each_stage_on_its_predecessor(spark, data_root):
    tables = f"{data_root}/sf0.01"
    docs, kept = queries.documents(spark, tables), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, tables), name)
        kept[name] = docs.collect()
        assert name == "packing" or docs.columns == columns
    texts = {r.doc_id: r.text for r in kept["toxicity"]}
    assert 850 < len(texts) < 1000
    groups = expected(texts, jaccard_join.Similar(5, 80))
    assert sorted(r.doc_id for r in kept["near_copies"]) == sorted(d for d, (_, component) in groups.items() if d == component)
    assert [r.doc_id for r in sorted(kept["secrets"])] == [r.doc_id for r in sorted(kept["near_copies"])]
    assert not any(plain.base_secrets(r.text) for r in kept["secrets"])
    lengths = defaultdict(int)
    for r in kept["packing"]:
        lengths[r.sequence_id] += r.length
    assert max(lengths.values()) <= 2048
    assert {r.doc_id for r in kept["packing"]} == {r.doc_id for r in kept["source_mix"]}


def test_rows_without_id_and_reused_ids_stay(spark):
    """Documents made up for the test: repeated rows, two texts under one id, no ids, a copy."""
    long = lambda w: " ".join(f"{w}{k}" for k in range(30))
    rows = [(1, long("a")), (1, long("a")), (2, long("b")), (2, long("c")), (None, long("d")), (None, long("e")), (5, long("a")), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(map(tuple, out.collect()), key=repr) == sorted({r for r in rows if r[0] != 5}, key=repr)
