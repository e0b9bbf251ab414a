"""Session feeds that landed as text: JSON lines, or CSV with a header line in each file.

Both are read with the typed feed's schema and give the same rows. A record that can't be
read, such as a line that a broken-off upload cut short, gives a row with ``error`` and its
text in ``broken_text``, and leaves its neighbours alone.

In CSV, an empty field is NULL and a quoted empty one is empty text; a quote within quotes
is doubled, and quoted text may hold line breaks. Times carry their offset from UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock import schemas
from paddock.session import ensure_checkpoint_dir

TIMES = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
BROKEN = "broken_record"
#: No text of the feed is a single null character, so that NULL and empty text stay apart.
NO_TEXT = "\0"
OPTIONS = {
    "json": {},
    "csv": {"header": True, "multiLine": True, "quote": '"', "escape": '"', "nullValue": NO_TEXT, "emptyValue": "", "lineSep": "\n", "columnPruning": False,
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "maxCharsPerColumn": -1, "enforceSchema": True},
}


def read_text_feed(spark: SparkSession, path: str, fmt: str, declared: T.StructType = schemas.SESSION_RESULTS) -> DataFrame:
    """The records under ``path`` with the declared columns, ``error`` and ``broken_text`` (both NULL for sound records)."""
    if fmt not in OPTIONS:
        raise ValueError(f"unknown feed format {fmt}")
    schema = T.StructType([*declared.fields, T.StructField("broken_text", T.StringType())])
    rows = (spark.read.schema(schema).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "broken_text")
            .option("timestampFormat", TIMES).options(**OPTIONS[fmt]).format(fmt).load(path))
    sound = F.col("broken_text").isNull()
    # Spark's text readers judge a record by the columns that a query uses, so all are read once and kept.
    ensure_checkpoint_dir(spark)
    return rows.select(*[F.when(sound, F.col(c)).alias(c) for c in declared.fieldNames()], F.when(~sound, F.lit(BROKEN)).alias("error"), "broken_text").checkpoint()
