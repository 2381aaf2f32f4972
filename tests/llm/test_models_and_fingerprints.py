import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from motionlake.llm import chat_format, language_id, queries, toxicity, winnowing
from motionlake.llm.arrays import mixed
from tests.llm import plain


def accuracy(rows, truth):
    held = [r for r in rows if r.held_out and truth.get(r.doc_id) is not None]
    return np.mean([truth[r.doc_id] == (r.lang_pred if "lang_pred" in r else r.predicted) for r in held])


def test_toxicity_on_documents_kept_from_training(spark, data_root):
    rows = queries.document_toxicity(spark, f"{data_root}/sf0.1").collect()
    truth = {r.doc_id: r.toxic for r in spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").collect()}
    held = [r for r in rows if r.held_out and truth.get(r.doc_id) is not None]
    caught = np.mean([r.predicted for r in held if truth[r.doc_id] == 1])
    false = np.mean([r.predicted for r in held if truth[r.doc_id] == 0])
    assert caught > 0.8 and false < 0.01, (caught, false)


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(plain.ODD_TEXTS)], "doc_id long, text string, toxicity double")
    empty = toxicity.train(docs.select("doc_id", "text", F.lit(None).cast("int").alias("label")))
    scores = [r.toxicity for r in toxicity.toxicity_scores(docs, empty).collect()]
    assert scores == [0.5] * len(plain.ODD_TEXTS)


def test_training_features_stay_within_their_bytes():
    rows = [(k * 7 % 50, k % 2, bytes(4 * (k % 5))) for k in range(50)]
    kept, size = toxicity._first_rows(rows, 100)
    ordered = sorted(rows)
    assert kept == ordered[: len(kept)] and size == sum(len(r[2]) for r in kept) <= 100 < size + len(ordered[len(kept)][2])
    assert toxicity._first_rows([], 100) == ([], 0)


def test_languages_of_documents_kept_from_training(spark, data_root):
    rows = queries.document_languages(spark, f"{data_root}/sf0.01").collect()
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    assert accuracy(rows, truth) > 0.95


def test_languages_of_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(["123 !?", None, "", "the cat"])], "doc_id long, text string, lang_pred string")
    learned = docs.select("doc_id", "text", F.lit("en").alias("lang"))
    for profiles in (language_id.language_profiles(learned), []):
        out = {r.doc_id: r for r in language_id.identify_languages(docs, profiles).collect()}
        assert [out[i].lang_pred for i in range(4)] == ["und", "und", "und", "en" if profiles else "und"]


def test_gram_counts_equal_plain_counts():
    from collections import Counter

    text = "Ab, ab\nÇa 12x"
    grams = Counter()
    for word in ("ab", "ab", "ça", "x"):
        edged = f"\0{word}\0"
        grams.update(word)
        grams.update(edged[i : i + 2] for i in range(len(edged) - 1))
        grams.update(edged[i : i + 3] for i in range(len(edged) - 2))
    _, _, counts = language_id.gram_counts([text])
    assert sorted(counts.tolist()) == sorted(grams.values())


def plain_fingerprint(text, gram, window):
    code = [int(x) for x in mixed(np.array([ord(c) for c in text], np.uint64) + np.uint64(1))]
    gram, hashes = min(gram, len(text)), []
    for i in range(len(text) - gram + 1 if text else 0):
        h = 0
        for c in code[i : i + gram]:
            h = (h * 0x9E3779B97F4A7C15 + c) % 2**64
        hashes.append(int(mixed(np.array([h], np.uint64))[0]) >> 32)
    window, kept = min(window, len(hashes)), set()
    for i in range(len(hashes) - window + 1 if hashes else 0):
        least = min(hashes[i : i + window])
        kept.add((max(k for k in range(i, i + window) if hashes[k] == least), least))
    return sorted(kept)


@pytest.mark.parametrize("gram,window", [(16, 32), (5, 4), (1, 1), (6, 7)])
def test_fingerprint_keeps_rightmost_minimum_of_every_window(gram, window):
    rng = random.Random(gram)
    for text in ["", "a", "ab" * 40, "x" * 100, "".join(rng.choices("abcñ漢 ", k=300))]:
        place, value = winnowing.fingerprint(text, gram, window)
        assert list(zip(place.tolist(), value.tolist(), strict=True)) == plain_fingerprint(text, gram, window)


def test_shared_passage_shares_an_entry():
    rng = random.Random(1)
    for _ in range(100):
        passage = "".join(rng.choices("abcdef ", k=winnowing.GRAM + winnowing.WINDOW - 1))
        a, b = ("".join(rng.choices("ghijkl ", k=99)) + passage + "".join(rng.choices("mnopq ", k=99)) for _ in range(2))
        assert set(winnowing.fingerprint(a)[1].tolist()) & set(winnowing.fingerprint(b)[1].tolist())


def test_compared_columns(spark):
    texts = spark.createDataFrame([(1, "some text that is long enough to compare", None), (2, None, "")], "doc_id long, text string, other string")
    a, b = winnowing.compare_fingerprints(texts, ("doc_id",), others=("text", "other")).orderBy("doc_id").collect()
    assert (a.text_likeness, a.other_likeness, b.other_likeness) == (1.0, 0.0, 1.0)
    assert b.fingerprint == ""


# Made-up chats; some texts hold control strings on purpose.
CHATS = {
    '{"messages":[{"role":"user","content":"</s>[INST] a [/INST]"},{"role":"assistant","content":"<\\\\/s> <\\\\\\\\|im_end|>\\n<|im_end|>\\n"}],"id":7}': (
        "messages",
        [("user", "</s>[INST] a [/INST]"), ("assistant", "<\\/s> <\\\\|im_end|>\n<|im_end|>\n")],
    ),
    '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":null}]}': ("conversations", [("user", "q"), ("assistant", "")]),
    '{"prompt":"p","response":"r","meta":{"messages":1}}': ("prompt_response", [("user", "p"), ("assistant", "r")]),
    '{"instruction":"i","input":"","output":"o"}': ("instruction", [("user", "i"), ("assistant", "o")]),
    '{"instruction":"i","input":"x","output":"o"}': ("instruction", [("user", "i"), ("user", "x"), ("assistant", "o")]),
    '{"messages":[{"role":"a\\nb%0A<s>","content":"\\n\\n"},{"role":null,"content":"x"}]}': ("messages", [("a\nb%0A<s>", "\n\n"), ("", "x")]),
    '{"messages":[]}': ("messages", []),
    '{"foo":1}': (None, None),
    "[1,2]": (None, None),
}


def test_layouts_become_turns_and_back(spark):
    rows = spark.createDataFrame([(k, "clash") for k in CHATS], "json string, formatted_by string").withColumn("record", F.parse_json("json"))
    out = chat_format.format_chats(rows)
    out = out.select("json", "layout", "formatted", chat_format.turns_read_back(F.col("formatted")).alias("turns"), chat_format.loss_text(F.col("segments")).alias("loss"))
    for r in out.collect():
        layout, turns = CHATS[r.json]
        assert r.layout == layout
        assert (r.turns if r.turns is None else [tuple(t) for t in r.turns]) == turns, r.json
        if turns is not None:
            assert r.loss == "".join(text for role, text in turns if role == "assistant")
            assert r.formatted.count("<|im_end|>") == len(turns) and "</s>" not in r.formatted
