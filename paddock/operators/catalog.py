"""Catalog tools over the stored tables: ad-hoc SQL, schemas with samples, table statistics."""

from __future__ import annotations

import logging

from py4j.java_gateway import is_instance_of
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import schemas

log = logging.getLogger(__name__)

YEAR_RANGE_TABLES = ("race_results", "qualifying_results", "drivers_championship",
                     "constructors_championship", "race_calendar")


class RefusedStatement(ValueError):
    """SQL that isn't a query, and so could change tables, views or settings."""


#: Functions that call any Java method, and so could do more than read.
CALLS = {"reflect", "java_method", "try_reflect"}
PLAN = "org.apache.spark.sql.catalyst.plans.QueryPlan"


def check_query(spark: SparkSession, sql: str) -> None:
    """Refuse SQL that is anything but a query, before Spark runs it (it runs commands at once).

    Spark's own parser decides: the text must be a query as a whole. Text that is
    no SQL at all raises the parser's error.
    """
    parser = spark._jsparkSession.sessionState().sqlParser()
    try:
        plan = parser.parseQuery(sql)
    except ParseException:
        parser.parsePlan(sql)
        raise RefusedStatement("only queries are allowed") from None
    nodes, gateway = [plan], spark.sparkContext._gateway
    while nodes:
        node = nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind == "UnresolvedFunction" and node.nameParts().last().lower() in CALLS:
            raise RefusedStatement("functions that call Java methods are not allowed")
        below = [node.children(), node.innerChildren(), *([node.expressions()] if is_instance_of(gateway, node, PLAN) else [])]
        nodes += [seq.apply(i) for seq in below for i in range(seq.size())]


def run_sql(tables: dict[str, DataFrame], sql: str, args: dict | None = None) -> DataFrame:
    """Answer a query with named ``:name`` parameters over the given tables; anything else is refused.

    Parameters are bound by Spark, never spliced into the text. The tables are registered as
    temporary views of their session, which should be one of its own (``spark.newSession()``),
    so that no view of the caller is replaced.
    """
    spark = next(iter(tables.values())).sparkSession
    check_query(spark, sql)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})


def run_script(tables: dict[str, DataFrame], statements: list[str], args: dict | None = None) -> list[tuple[int, str, int | None]]:
    """Number, verdict ('answered', 'refused' or 'failed') and row count of each statement; none stops the next."""
    out = []
    for number, sql in enumerate(statements, 1):
        try:
            out.append((number, "answered", run_sql(tables, sql, args).count()))
        except RefusedStatement:
            out.append((number, "refused", None))
        except PySparkException as error:
            log.info("statement %d failed: %s", number, error)
            out.append((number, "failed", None))
    return out


def describe_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each stored table: name, Spark type string and 1-based ordinal.

    Types are those the typed scan returns (the declared ones), read from the
    DataFrames' schemas.
    """
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        for i, field in enumerate(df.schema.fields, start=1):
            rows.append((name, field.name, field.dataType.simpleString(), i))
    return spark.createDataFrame(rows, "table_name STRING, column_name STRING, data_type STRING, ordinal INT")


def table_samples(tables: dict[str, DataFrame], n: int = 3) -> DataFrame:
    """The ``n`` rows with the lowest first-column values of each table, as JSON text."""
    parts = []
    for name, df in tables.items():
        first = df.columns[0]
        top = df.orderBy(*(F.asc_nulls_last(c) for c in df.columns)).limit(n)
        parts.append(top.select(
            F.lit(name).alias("table_name"),
            F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row_json"),
            F.col(first).cast("string").alias("first_value"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_stats(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each stored table; least and greatest year of the five non-sprint tables."""
    parts = []
    for name in schemas.STORED_TABLES:
        df = tables[name]
        with_years = name in YEAR_RANGE_TABLES
        parts.append(df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            (F.min("year") if with_years else F.lit(None).cast("int")).alias("min_year"),
            (F.max("year") if with_years else F.lit(None).cast("int")).alias("max_year"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
