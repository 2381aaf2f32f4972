import xxhash

from motionlake.llm.sampling import first_by_hash


def hashed(doc_id):
    h = xxhash.xxh64(doc_id.to_bytes(8, "little", signed=True), seed=42).intdigest()
    return h - (1 << 64) if h >> 63 else h


def test_sample_has_the_smallest_hashes_of_each_group(spark):
    rows = [(i, "hot" if i % 10 else "rare") for i in range(20_000)] + [(5, "hot"), (-3, None)]
    frame = spark.createDataFrame(rows, "doc_id long, lang string").where("lang is not null")
    for most in (300, {"hot": 1000, "rare": 5}, 50_000):
        found = {r.doc_id for r in first_by_hash(frame, "lang", most).collect()}
        expected = set()
        for lang in ("hot", "rare"):
            own = sorted((hashed(i), i) for i, x in rows if x == lang)
            expected |= {i for _, i in own[: most[lang] if isinstance(most, dict) else most]}
        assert found == expected
    assert first_by_hash(frame.limit(0), "lang", 5).count() == 0
