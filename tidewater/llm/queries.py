"""Ready-made jobs: each applies one corpus operator to a whole table of an input folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (benchmarks, boilerplate, byte_pairs, language, mixing, near_duplicates, passages, personal_data, quality, secrets,
                           vector_codes, warc)
from tidewater.llm.common import staged
from tidewater.sources.inputs import read_input


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the quality cascade keeps it."""
    docs = read_input(spark, folder, "documents")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality.judge(docs, counts, keep=["doc_id"])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", *counts, failed.alias("base_failed"), "kept")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; four fifths of the labelled ones train the models."""
    docs = read_input(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language.train(docs.where("not held_out"))
    return language.identify(docs, model, keep=["doc_id", "held_out"]).select(
        "doc_id", "held_out", "lang_pred", "score", "accepted")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document consists of benchmark items, and which ones."""
    docs = read_input(spark, folder, "documents")
    hits = benchmarks.benchmark_hits(docs, read_input(spark, folder, "benchmark"), keep=["doc_id"])
    return hits.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                       benchmarks.contaminated().alias("contaminated"))


def joined(spans: Column) -> Column:
    """Spans as comma-separated ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def of_kind(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the strict spans, and all spans."""
    found = personal_data.personal_data(read_input(spark, folder, "documents"))
    strict = F.filter("spans", lambda s: s.strict)
    counts = (of_kind(strict, k).alias(f"n_{k}") for k in personal_data.KINDS)
    return found.select("doc_id", *counts, F.sha2(joined(strict), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the three basic kinds, and all spans."""
    found = secrets.secrets(read_input(spark, folder, "documents"))
    kinds = ("assign", "access", "hex")
    counts = (of_kind(F.col("spans"), k).alias(f"n_{k}") for k in kinds)
    base = F.filter("spans", lambda s: s.kind.isin(*kinds))
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def boilerplate_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that at least ten sources share and long lines that others hold too."""
    return boilerplate.without_boilerplate(read_input(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of 400 bytes or more, and a digest of the rest."""
    found = passages.repeated_passages(read_input(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256", "spans")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to, and its text's number of links."""
    return near_duplicates.near_duplicates(read_input(spark, folder, "documents")).select("doc_id", "group_id", "n_links")


def domain_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often every document should be drawn for the domains to meet their target shares."""
    return mixing.mixed(read_input(spark, folder, "documents"), read_input(spark, folder, "labels"), keep=["doc_id"])


def web_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's capture after a round trip through WARC archives."""
    pages = read_input(spark, folder, "pages")
    number = pages.schema["page_id"].dataType
    field = lambda name: F.col("metadata.fields")[name].cast(number)
    return warc.archived(pages).select(
        field("page-id").alias("page_id"), "response.payload_bytes", "response.payload_digest", F.col("response.kind").alias("record_type"),
        field("original-page-id").alias("refers_to"), "response.target", "response.intact")


def token_ids(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Number and digest of every document's BPE token ids, and a digest of the bytes they decode to.

    The ranks are those of ``rank_file``, by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    vocabulary = byte_pairs.Vocabulary(spark, byte_pairs.read_ranks(path))
    ids = F.col("ids")
    return vocabulary.encoded(read_input(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"), F.sha2(vocabulary.packed(ids), 256).alias("ids_sha256"),
        F.sha2(vocabulary.decoded(ids), 256).alias("decoded_sha256"))


def vector_codes_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as four codebook entries, with its error, that of all vectors with its label, and a digest of the codebooks."""
    coded, books = vector_codes.compressed(read_input(spark, folder, "embeddings"), keep=["vec_id", "label"])
    coded = staged(coded, "coded-vectors")
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.sha2(F.lit(books.text() if books else ""), 256).alias("codebooks_sha256"))
