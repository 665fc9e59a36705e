"""Results of saved on-chain queries: one bronze table per query, whatever its fields are called."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.bars import partition_columns
from tidewater.session import fresh_lake_path
from tidewater.sources.inputs import read_input
from tidewater.sources.lake import BAR_KEYS, BAR_PARTITIONS, Lake, append_rows, exists

VALUE_COLUMNS = ["query_id", "table_name", "symbol", "timestamp", "field", "number", "text"]


def latest_executions(results: DataFrame) -> DataFrame:
    """The last completed execution of each query."""
    done = results.where("state = 'COMPLETED'")
    newest = F.max_by(F.struct("table_name", "symbol", "time_column", "rename_from", "rename_to", "body"), F.struct("executed_at", "execution_id"))
    return done.groupBy("query_id").agg(newest.alias("of")).select("query_id", "of.*")


def new_name(field: Column, present: Column) -> Column:
    """The field's name after the wanted renames; one whose new name is a field already keeps its own."""
    wanted = F.get("rename_to", F.array_position("rename_from", field).cast("int") - 1)
    return F.when(wanted.isNotNull() & ~F.array_contains(present, wanted), wanted).otherwise(field)


def query_values(results: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """One row per query, time and field of each query's latest result: a ``number`` or a ``text``.

    The time is read as UTC from the field that ``time_column`` names; objects without one are
    left out, and of several with one time the first in the result counts.  ``start`` and
    ``end`` bound it, inclusive.  Null and absent fields give no row.
    """
    rows = F.try_variant_get(F.try_parse_json("body"), "$.result.rows", "array<map<string,variant>>")
    results = latest_executions(results).withColumn("rows", rows)
    present = F.array_distinct(F.flatten(F.transform("rows", F.map_keys)))
    objects = results.withColumn("present", present).select("*", F.posexplode("rows").alias("at", "fields")).drop("rows", "body")
    time = F.try_variant_get(F.try_element_at("fields", F.col("time_column")), "$", "string")
    timed = objects.withColumn("timestamp", F.regexp_replace(time, r"\s*UTC$", "").try_cast("timestamp")).where("timestamp is not null")
    for bound, keep in ((start, F.col("timestamp") >= F.lit(start).cast("timestamp")), (end, F.col("timestamp") <= F.lit(end).cast("timestamp"))):
        timed = timed.where(keep) if bound else timed
    first = timed.groupBy("query_id", "timestamp").agg(F.min_by(F.struct("table_name", "symbol", "time_column", "rename_from", "rename_to", "present", "fields"), "at").alias("of"))
    values = first.select("query_id", "timestamp", "of.*").select("*", F.explode("fields").alias("name", "value")).where("name <> time_column")
    kind = F.schema_of_variant("value")
    number = F.when(kind.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), F.try_variant_get("value", "$", "double"))
    text = F.when(kind == "STRING", F.try_variant_get("value", "$", "string"))
    named = values.select("query_id", "table_name", "symbol", "timestamp", new_name(F.col("name"), F.col("present")).alias("field"),
                          number.alias("number"), text.alias("text"))
    return named.where("number is not null or text is not null")


def column_of_value() -> Column:
    """The column of a query's own table that a value goes to."""
    return F.when(F.col("text").isNull(), F.col("field")).otherwise(F.concat("field", F.lit(":text")))


def as_table(values: DataFrame, fields: list[str]) -> DataFrame:
    """One query's values as a row per time, with columns for the numbers and ``<field>:text`` for the texts.

    ``fields`` lists the columns wanted; a field that changes its kind never changes a column's type.
    """
    cells = values.withColumn("column", column_of_value())
    of = lambda c: F.max(F.when(F.col("column") == c, F.col("text" if c.endswith(":text") else "number")))
    return partition_columns(cells.groupBy(*BAR_KEYS).agg(*(of(c).alias(c) for c in fields)), with_ingested_at=False)


def save_results(spark: SparkSession, values: DataFrame, lake: Lake) -> None:
    """Add each query's values to ``bronze/<table_name>``; stored times are not touched.

    Each saved query has columns of its own and so a write of its own.  The values are first
    dealt into a folder per table, so that a write reads its own rows only and all writes
    together take time and tasks in proportion to the tables.  Later results may bring new
    fields, so read these tables with ``mergeSchema``.
    """
    staged = fresh_lake_path(spark, "saved_query_values")
    dealt = values.withColumn("part", F.xxhash64("table_name"))
    dealt.hint("rebalance", "part").write.partitionBy("part").parquet(staged)
    tables = dealt.groupBy("table_name", "part").agg(F.sort_array(F.collect_set(column_of_value())).alias("fields")).collect()

    def save(table: Row) -> None:
        path = lake.path("bronze", table.table_name)
        own = spark.read.schema(values.schema).parquet(f"{staged}/part={table.part}").where(F.col("table_name") == table.table_name)
        rows = as_table(own, table.fields)
        if exists(spark, path):
            key = [*BAR_KEYS, *(p for p in BAR_PARTITIONS if p not in BAR_KEYS)]
            stored = spark.read.schema(rows.select(*key).schema).parquet(path)
            rows = rows.join(stored, key, "left_anti")
        append_rows(rows, path, by_size=True)

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(save, tables))


def saved_query_ingest(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None, lake: Lake | None = None) -> DataFrame:
    """Import the latest result of every saved query into a bronze table of its own; returns the imported values."""
    values = query_values(read_input(spark, folder, "saved_query_results"), start, end).checkpoint(eager=True)
    save_results(spark, values, lake or Lake.fresh(spark, "saved_query_ingest"))
    return values.select(*VALUE_COLUMNS)


# Reference result over the raw input table (a view named after it), used by tests.
SAVED_QUERY_INGEST_SQL = """
WITH latest AS (
  SELECT DISTINCT ON (query_id) * FROM saved_query_results WHERE state = 'COMPLETED'
  ORDER BY query_id, executed_at DESC, execution_id DESC
),
objects AS (
  SELECT * EXCLUDE (body), unnest(json_extract(body, '$.result.rows[*]')) AS fields,
         generate_subscripts(json_extract(body, '$.result.rows[*]'), 1) AS pos
  FROM latest
),
pairs AS (SELECT query_id, pos, fields, unnest(json_keys(fields)) AS name FROM objects),
present AS (SELECT query_id, list(DISTINCT name) AS names FROM pairs GROUP BY query_id),
timed AS (
  SELECT *, TRY_CAST(replace(json_extract_string(fields, '$."' || time_column || '"'), ' UTC', '') AS TIMESTAMP) AS timestamp FROM objects
),
first AS (SELECT DISTINCT ON (query_id, timestamp) * FROM timed WHERE timestamp IS NOT NULL ORDER BY query_id, timestamp, pos),
named AS (
  SELECT f.query_id, f.table_name, f.symbol, f.timestamp, p.name, json_extract(f.fields, '$."' || p.name || '"') AS value,
         f.rename_to[list_position(f.rename_from, p.name)] AS wanted, present.names
  FROM first f JOIN pairs p USING (query_id, pos) JOIN present USING (query_id)
  WHERE p.name <> f.time_column
)
SELECT query_id, table_name, symbol, timestamp,
       CASE WHEN wanted IS NOT NULL AND NOT list_contains(names, wanted) THEN wanted ELSE name END AS field,
       CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(value AS DOUBLE) END AS number,
       CASE WHEN json_type(value) = 'VARCHAR' THEN value ->> '$' END AS text
FROM named WHERE json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')"""
