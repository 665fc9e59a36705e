"""From raw documents to a weighted training corpus, one written stage after another.

Null and empty texts go with the quality rules, and of repeated rows one stays; empty tables
give an empty corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import benchmarks, boilerplate, mixing, near_duplicates, quality
from tidewater.llm.common import staged
from tidewater.sources.inputs import read_input


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality.passing(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that at least ten sources share and long lines that documents repeat, but for one copy."""
    return boilerplate.without_boilerplate(docs).select(docs.columns)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that benchmark items contaminate."""
    return benchmarks.decontaminated(docs, read_input(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the rate at which each document should be drawn.

    Documents with rate 0 go, and so do those that are most likely toxic and those that the
    line dedup has emptied.
    """
    mixed = mixing.mixed(docs, read_input(spark, sf_dir, "labels"))
    return mixed.where("rate > 0 and n_tokens > 0 and coalesce(posterior['toxic'], 0) < 0.5")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicate_removal),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next reads it."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
