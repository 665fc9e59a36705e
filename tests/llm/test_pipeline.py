"""The corpus pipeline on a small folder of documents made up for this test."""

import random

import corpus_pipeline
from tidewater.llm import personal_data

RNG = random.Random(8)
WORDS = ["".join(RNG.choices("abcdefghijklm", k=5)) for _ in range(900)]

VILE = " ".join(f"vile{c}" for c in "abcdefghijklmnopqrstuvwxyz")


def prose(n):
    return " ".join(RNG.choices(WORDS, k=n)).capitalize() + "."


def folder_of(spark, path, docs, labels, items):
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect(spark, scratch_dir):
    item, passage, original = prose(40), prose(60), prose(150)
    texts = {i: prose(120) for i in range(100)}
    texts |= {i: f"{prose(60)} {VILE} {prose(60)}" for i in range(100, 130)}
    texts |= {200: original, 201: original, 202: original.replace(original.split()[70], "edited", 1), 203: item, 204: "#### $$$$ ####", 205: None, 206: "",
              207: f"{passage}\n{prose(90)}", 208: f"{prose(90)}\n{passage}"}
    docs = [(i, t, "en", f"s{i % 7}", len(t or "")) for i, t in texts.items()]
    labels = [(i, 1, int(100 <= i < 130)) for i in range(130) if i % 3]
    out = corpus_pipeline.run(spark, folder_of(spark, scratch_dir, docs, labels, [("q", item)]))
    kept = {r.doc_id: r for r in out.collect()}
    assert set(kept) == {*range(100), 200, 207, 208}, {i: kept[i].posterior for i in kept if i >= 100}
    assert all(r.rate > 0 for r in kept.values())
    assert passage in kept[207].text and passage not in kept[208].text
    assert all(kept[i].text == texts[i] for i in range(100))


def test_empty_tables(spark, scratch_dir):
    assert corpus_pipeline.run(spark, folder_of(spark, scratch_dir, [], [], [])).count() == 0


def test_overlapping_spans_are_redacted_once():
    text = "+10.20.30.40 hello there"  # digits made up for this test
    assert personal_data.redacted(text, [("phone", 0, 12), ("ip", 1, 12)]) == "[phone] hello there"
    assert personal_data.redacted("abcdef", [("b", 2, 5), ("a", 1, 3)]) == "a[a]f" and personal_data.redacted("x", []) == "x"
