"""Near duplicates, boilerplate, languages, mixing and WARC captures on small made-up tables."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import boilerplate, language, mixing, near_duplicates, quality, queries, warc

RNG = random.Random(3)
WORDS = ["".join(RNG.choices("abcdefghij", k=5)) for _ in range(400)]


def prose(n):
    return RNG.choices(WORDS, k=n)


def test_near_duplicates_match_all_pairs(spark):
    base = prose(200)
    texts = [None, "", "two words", "Two  WORDS", " ".join(base), " ".join(base), " ".join(prose(200))]
    for edits in (1, 2, 3, 4, 6, 8):
        copy = list(base)
        for at in RNG.sample(range(200), edits):
            copy[at] = "edited"
        texts.append(" ".join(copy))
    sets = [near_duplicates.shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if (texts[i] or "") == (texts[j] or "") or a and b and len(a & b) >= 0.8 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, key int")
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: group.index(g) for i, g in enumerate(group)}
    kept = near_duplicates.one_of_each_group(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(got.values()))
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_links_count_every_similar_text(spark):
    base = prose(150)
    texts = [" ".join(prose(100))]
    for i in range(600):  # more than two blocks of different copies
        copy = list(base)
        for at in RNG.sample(range(150), 1 + i % 4):
            copy[at] = f"edit{i}"
        texts.append(" ".join(copy))
    sets = [near_duplicates.shingles(t) for t in texts]
    want = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    docs = spark.createDataFrame([*enumerate(texts), (601, texts[1])], "doc_id long, text string")
    got = {r.doc_id: r.n_links for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == dict(enumerate([*want, want[1]]))


def test_boilerplate_keeps_one_copy(spark):
    rows = [(i, f"own line {i}\n footer of all \nshared by few" if i < 4 else f"footer of all\nown {i}", f"s{i}", 5) for i in range(12)]
    rows += [(20, None, "s1", 5), (21, "", None, 5), (22, "footer of all", None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, cut int")
    got = {r.doc_id: r.text for r in boilerplate.without_boilerplate(docs).collect()}
    want = {i: t if i == 0 or not t else "\n".join(x for x in t.split("\n") if x.strip() != "footer of all") for i, t, _, _ in rows}
    assert got == want
    assert boilerplate.without_boilerplate(docs, min_sites=14).where("n_removed_lines > 0").count() == 0


def test_long_lines_go_from_the_second_document_on(spark):
    long, short = " ".join(prose(51)), " ".join(prose(50))
    rows = [(1, f"{long}\n{short}\none", "a"), (2, f" {long}\n{short}\ntwo", "a"), (3, f"{short}\n{long}", "b"), (None, f"{long}\nnone", "a")]
    rows += [(4, f"{long} x\n{long} x", "a")]
    got = boilerplate.without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: f"{short}\ntwo", 3: short, None: "none", 4: rows[4][1]}


def test_languages_of_held_out_documents(spark, sf0001):
    got = {r.doc_id: r for r in queries.languages(spark, sf0001).collect()}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    held = [r for r in docs if got[r.doc_id].held_out and len(r.text) > 50]
    assert len(got) == len(docs) and sum(got[r.doc_id].lang_pred == r.lang for r in held) >= 0.95 * len(held)
    odd = spark.createDataFrame([(1, None), (2, "12 34"), (3, "")], "doc_id long, text string")
    model = language.train(spark.read.parquet(f"{sf0001}/documents.parquet"))
    for m in (model, None):
        assert {r.lang_pred for r in language.identify(odd, m).collect()} == {"und"}
    # each distribution of the next character sums to one
    assert (2.0 ** model.lower.reshape(-1, language.SYMBOLS, len(model.languages))).sum(1) == pytest.approx(1, abs=1e-3)


def test_rates_meet_target_shares(spark):
    rows = [(i, " ".join(prose(30) + ["awful"] * (i % 5 == 0)), 1, int(i % 5 == 0)) for i in range(300)] + [(None, None, 1, 0), (900, "", 0, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")
    got = mixing.mixed(docs, labels, {"good": 0.9, "toxic": 0.1}).collect()
    expected = sum(r.rate * r.n_tokens * r.posterior["toxic"] for r in got) / sum(r.n_tokens for r in got)
    assert len(got) == len(rows) and min(r.rate for r in got) >= 0 and expected == pytest.approx(0.1, abs=0.01)
    assert {r.rate for r in mixing.mixed(docs, labels.limit(0)).collect()} == {1.0}


def test_rates_of_overlapping_domains_and_targets_out_of_reach(spark):
    # posteriors made up for this test: every document is partly of each domain
    rng = np.random.default_rng(6)
    rows = [(int(n), p.tolist()) for n, p in zip(rng.integers(0, 500, 2000), rng.dirichlet([2, 1, 0.5], 2000), strict=True)]
    scored = spark.createDataFrame(rows, "n_tokens long, posterior array<double>")
    shares = lambda r: np.array(scored.agg(*(F.sum(r * F.col("n_tokens") * F.col("posterior")[i]) / F.sum("n_tokens") for i in range(3))).first())
    met = mixing.fitted_rates(scored, ["a", "b", "c"], {"a": 0.5, "b": 0.4, "c": 0.1})
    assert shares(met) == pytest.approx([0.5, 0.4, 0.1], abs=1e-4) and scored.where(met < 0).count() == 0
    alike = scored.withColumn("posterior", F.array(F.lit(0.5), F.lit(0.5), F.lit(0.0)))
    with pytest.warns(UserWarning, match="no rates meet"):
        mixing.fitted_rates(alike, ["a", "b", "c"], {"a": 0.9, "b": 0.1})


def test_time_for_lines_grows_with_their_number(spark):
    def seconds(n):
        text = "\n".join("shared" if i % 2 else f"own {i}" for i in range(n))
        docs = spark.createDataFrame([(i, text if i == 1 else "shared", f"s{i}") for i in range(12)], "doc_id long, text string, source string")
        start = time.perf_counter()
        row = boilerplate.without_boilerplate(docs).where("doc_id = 1").first()
        assert row.n_removed_lines == n // 2 and row.text == "\n".join(f"own {i}" for i in range(0, n, 2))
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(200_000) < 5 * seconds(50_000) + 5


def test_captures_survive_the_round_trip(spark):
    pages = [(1, "http://a.b/c?d", "<p>é\r\n\r\nWARC/1.1\r\n</p>"), (2, None, None), (3, "http://x y\r\n/", ""), (4, "http://a.b/", "same"),
             (9, "http://c.d/", "same"), (9, "http://c.d/", "same"), (None, "u", "same")]
    rows = warc.archived(spark.createDataFrame(pages, "page_id long, url string, html string"), with_payload=True).collect()
    got = sorted((int(r.metadata.fields.get("page-id", 0)), r.response.kind, int(r.metadata.fields.get("original-page-id", 0)),
                  r.response.payload_bytes, r.response.payload_digest, r.request is not None) for r in rows)
    first = {1: 0, 2: 3, 3: 0, 4: 9, 9: 0, None: 9}
    want = sorted((i or 0, "revisit" if first[i] else "response", first[i], len((h or "").encode()), warc.sha1_base32((h or "").encode()), True)
                  for i, _, h in pages)
    assert got == want
    assert {bytes(r.response.payload).decode() for r in rows if r.response.kind == "response"} == {pages[0][2], "", "same"}


def test_measures_are_lazy():
    m = quality.Measures("a b")
    assert m.n_words == 2 and "n_repeat_words" not in vars(m)
