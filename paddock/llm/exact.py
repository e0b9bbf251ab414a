"""Exact deduplication by sorting contents.

Texts are range-partitioned by sampled splitters and sorted within partitions, on
disk where memory is short, so that equal texts stand next to each other. Each
text is then compared in full with its neighbour. The id is part of the splitters:
a text that a third of all rows share spreads over many partitions, and runs that
cross a border are joined by the lengths and SHA-256 digests of the texts at the borders, two a partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paddock.llm.textbatch import unused_names
from paddock.session import ensure_checkpoint_dir

SPACES = " \t\n\x0b\x0c\r"
_RUNS = pa.schema([("id", pa.int64()), ("points", pa.int32()), ("part", pa.int32()), ("place", pa.int64()), ("run", pa.int64()), ("sha", pa.string()), ("first", pa.string()), ("last", pa.string())])
#: Characters of a text in a splitter, so that the sample stays small; a hash orders texts that start alike.
SPLITTER = 32


def _number_runs(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number runs of equal neighbours; a last row tells the partition's first and last text by length and digest."""
    from pyspark import TaskContext

    part, run, place, first, last, sha = TaskContext.get().partitionId(), -1, 0, None, None, ""
    for batch in found:
        runs, shas = [], []
        for value in batch.column(2):
            text = value.as_buffer()
            if last is None or not text.equals(last):
                run, last, sha = run + 1, text, hashlib.sha256(text).hexdigest()
                first = f"{text.size} {sha}" if first is None else first
            runs.append(run)
            shas.append(sha)
        if n := len(batch):
            last = pa.py_buffer(last.to_pybytes())  # a copy, to let go of the batch
            none = pa.nulls(n, pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([part] * n, pa.int32()), pa.array(range(place, place + n), pa.int64()), pa.array(runs, pa.int64()), pa.array(shas, pa.string()), none, none], schema=_RUNS)
            place += n
    if last is not None:
        yield pa.RecordBatch.from_pylist([{"part": part, "run": run, "first": first, "last": f"{last.size} {sha}"}], schema=_RUNS)


def equal_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group texts that are identical without ASCII white space, and choose the row that stays.

    Of equal texts, the row with the most code points in the original text stays,
    then the one with the smallest id. Returns a row per document: the id, keep_id,
    group_size, kept and text_sha256 (of the text without white space).

    A null text counts as empty; empty texts are equal. A null id comes after all
    others. Of rows that repeat with the same id, or of several null ids, each is
    returned with the same keep_id and exactly one is kept.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    text = F.coalesce(F.col(text_column), F.lit(""))
    bare = F.translate(text, SPACES, "")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.length(text).alias("points"), bare.cast("binary").alias("text"),
                       F.substring(bare, 1, SPLITTER).alias("start"), F.xxhash64(bare).alias("hash"))
    ranged = rows.repartitionByRange("start", "hash", F.col("id").asc_nulls_last()).sortWithinPartitions("start", "hash", "text", F.col("id").asc_nulls_last())
    runs = ranged.select("id", "points", "text").mapInArrow(_number_runs, from_arrow_schema(_RUNS)).checkpoint()

    by_part = Window.orderBy("part")  # over one row for each partition
    goes_on = F.coalesce(F.lag("last").over(by_part) == F.col("first"), F.lit(False))
    borders = runs.filter("first IS NOT NULL").select("part", "run", goes_on.alias("goes_on"))
    newest = F.when((F.col("run") > 0) | ~F.col("goes_on"), F.struct("part", "run"))  # where the partition's last run begins
    borders = borders.withColumn("text_run", F.last(newest, ignorenulls=True).over(by_part.rowsBetween(Window.unboundedPreceding, -1)))
    joined = borders.filter("goes_on").select("part", F.lit(0).cast("long").alias("run"), "text_run")

    members = runs.filter("first IS NULL").drop("first", "last")
    order = F.struct((-F.col("points")).alias("points"), F.col("id").isNull().alias("no_id"), "id", "part", "place")
    in_part = members.groupBy("part", "run").agg(F.min(order).alias("best"), F.count("*").alias("size")).join(joined, ["part", "run"], "left")
    in_part = in_part.withColumn("text_run", F.coalesce("text_run", F.struct("part", "run")))
    groups = in_part.groupBy("text_run").agg(F.min("best").alias("best"), F.sum("size").alias("group_size"))
    # Members find their group by partition and run, which no text fills, however many copies it has.
    groups = in_part.select("part", "run", "text_run").join(groups, "text_run").drop("text_run")
    stays = (F.col("part") == F.col("best.part")) & (F.col("place") == F.col("best.place"))
    return members.join(groups, ["part", "run"]).select(F.col("id").alias(id_column), F.col("best.id").alias("keep_id"), "group_size", stays.alias("kept"), F.col("sha").alias("text_sha256"))


def keep_distinct(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when each text is kept once, with all their columns.

    Rows are found again by id and text, so null and repeated ids are handled like others.
    An empty table gives an empty one.
    """
    bare = F.sha2(F.translate(F.coalesce(F.col(text_column), F.lit("")), SPACES, ""), 256)
    key = lambda column: F.coalesce(F.col(column).cast("long"), F.lit(-(2**63)))
    keys = unused_names(docs.columns, "id_key", "text_key")
    stay = equal_texts(docs, id_column, text_column).filter("kept").select(key(id_column), "text_sha256").toDF(*keys)
    keyed = docs.withColumns(dict(zip(keys, (key(id_column), bare), strict=True)))
    return keyed.hint("merge").join(stay, keys, "left_semi").dropDuplicates(keys).select(docs.columns)


def distinct_texts(spark: SparkSession, source: str) -> DataFrame:
    """Which documents stay when texts that differ in white space only are kept once."""
    return equal_texts(spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text"))
