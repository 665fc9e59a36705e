"""Secret scanning with an incremental ledger of content-addressed texts.

Every distinct text is a blob named by its SHA-256.  The ledger table remembers which blobs
were scanned with which version of which rule, and what was found.  A run scans only the
pairs the ledger lacks and joins the findings back to every row that holds the blob.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import col
from tidewater.session import shared_dir

SPAN = "array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if group ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def id(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
)


def matches(text: Column, rule: Rule) -> Column:
    """Start and end, in code points, of the rule's leftmost matches.

    The text between matches and the matches themselves alternate, so a match starts after
    the lengths of all pieces before it.
    """
    whole, part = (F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(g)) for g in (0, rule.group))
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), whole.alias("hit"), part.alias("value"))
    start = F.lit(0).cast("int")
    none = F.array().cast(SPAN)
    walked = F.aggregate(
        pieces, F.struct(start.alias("at"), none.alias("spans")),
        lambda done, p: F.struct(
            (done.at + F.length(p.gap) + F.coalesce(F.length(p.hit), F.lit(0))).alias("at"),
            F.when(F.length(p.value) >= rule.least, F.concat(done.spans, F.array(F.struct(
                (done.at + F.length(p.gap)).alias("start"),
                (done.at + F.length(p.gap) + F.length(p.hit)).alias("end"))))).otherwise(done.spans).alias("spans")),
        lambda done: done.spans)
    return F.when(text.rlike(rule.pattern), walked).otherwise(none)


def open_ledger(docs: DataFrame, path: str) -> DataFrame | None:
    """The stored ledger, or None before the first run."""
    spark = docs.sparkSession
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    there = target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)
    return spark.read.schema(f"blob string, rule string, spans {SPAN}").parquet(path) if there else None


def scan_new(docs: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """Scan the blobs and rule versions that the ledger lacks, append them and return the ledger."""
    text = F.coalesce(col(text_col), F.lit(""))
    blobs = docs.select(F.sha2(text, 256).alias("blob"), text.alias("text"))
    known = open_ledger(docs, ledger_path)
    ids = F.array(*(F.lit(r.id) for r in rules))
    if known is None:
        todo = blobs.dropDuplicates(["blob"]).withColumn("todo", ids)
    else:
        seen = known.groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        left = F.array_except(ids, F.coalesce("seen", F.array().cast("array<string>")))
        todo = (blobs.join(seen, "blob", "left").withColumn("todo", left).where(F.size("todo") > 0)
                .dropDuplicates(["blob"]))
    results = F.array(*(F.struct(
        F.lit(r.id).alias("rule"),
        F.when(F.array_contains("todo", r.id), matches(F.col("text"), r)).alias("spans")) for r in rules))
    (todo.select("blob", F.explode(results).alias("r")).where("r.spans is not null")
     .select("blob", "r.rule", "r.spans").write.mode("append").parquet(ledger_path))
    return open_ledger(docs, ledger_path)


def secrets(docs: DataFrame, ledger_path: str | None = None, rules: tuple[Rule, ...] = RULES,
            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``blob`` and ``spans`` (start, rule order, kind, end).

    Without a ledger path a new ledger is made under the cluster's shared folder.  A null
    text counts as empty.  Rows with equal texts share one scan and get equal findings;
    spans come by start, then in the order of ``rules``.
    """
    path = ledger_path or f"{shared_dir(docs.sparkSession).rstrip('/')}/secret-ledger-{uuid.uuid4().hex}"
    ledger = scan_new(docs, path, rules, text_col)
    order = F.array(*(F.lit(r.id) for r in rules))
    findings = (
        ledger.where(F.col("rule").isin([r.id for r in rules]) & (F.size("spans") > 0))
        .select("blob", F.array_position(order, F.col("rule")).cast("int").alias("place"),
                F.split("rule", "@")[0].alias("kind"), F.explode("spans").alias("s"))
        .groupBy("blob")
        .agg(F.array_sort(F.collect_set(F.struct("s.start", "place", "kind", "s.end"))).alias("spans")))
    none = F.array().cast("array<struct<start:int,place:int,kind:string,end:int>>")
    rows = docs.select(col(id_col), F.sha2(F.coalesce(col(text_col), F.lit("")), 256).alias("blob"))
    return rows.join(findings, "blob", "left").select(col(id_col), "blob", F.coalesce("spans", none).alias("spans"))
