"""Landing extract files delivered as CSV or JSON text.

A delivery is a folder ``source_file=<name>/delivery=<number>`` of text files.  CSV
files have a header, quote text with ``"`` and write null as nothing and empty text
as ``""``; JSON files hold one object per record.  Files are read under the declared
columns.  A record that doesn't fit them is kept as it came, beside the whole ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MALFORMED = "malformed_text"
LINEAGE = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("delivery", T.StringType())])
TIMES = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]", "dateFormat": "yyyy-MM-dd"}
#: The CSV reader takes null for empty text unless empty text has a mark of its own;
#: this one is from a range of characters that are never assigned.
EMPTY = "﷐"


def read_deliveries(spark: SparkSession, folder: str, file_format: str, schema: T.StructType) -> DataFrame:
    """Read all deliveries of one format (``csv`` or ``json``).

    Returns the declared columns, ``source_file``, ``delivery``, ``file_format`` and
    ``malformed_text``.  The text of a malformed record is kept there and its
    other columns are null; in a whole record it is null.
    """
    declared = T.StructType([*schema.fields, T.StructField(MALFORMED, T.StringType()), *LINEAGE.fields])
    reader = spark.read.schema(declared).option("columnNameOfCorruptRecord", MALFORMED).options(**TIMES)
    if file_format == "csv":
        reader = reader.options(header=True, multiLine=True, quote='"', escape='"', emptyValue=EMPTY, enforceSchema=True)
    rows = reader.format(file_format).load(folder)
    whole = F.col(MALFORMED).isNull()
    # A record read by itself still ends with its line break.
    text = F.regexp_replace(MALFORMED, r"\r?\n\z", "")

    def value(field: T.StructField):
        column = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            column = F.when(column == EMPTY, F.lit("")).otherwise(column)
        return F.when(whole, column).alias(field.name)

    return rows.select(*map(value, schema.fields), "source_file", "delivery", F.lit(file_format).alias("file_format"), text.alias(MALFORMED))


def land_text_files(spark: SparkSession, folders: dict[str, str], schema: T.StructType, raw_root: str) -> DataFrame:
    """Land the deliveries of some folders, by format, in the raw layer at ``raw_root``.

    Each delivery has its own folder there.  Landing it again replaces its earlier
    landing, and other deliveries stay.  Returns the whole raw layer.
    """
    for file_format, folder in folders.items():
        rows = read_deliveries(spark, folder, file_format, schema)
        # The writer sorts what a task holds, so no task should hold much more than others.
        rows.withColumn("landed_file", F.col("source_file")).hint("rebalance", "landed_file", "delivery").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("landed_file", "delivery").parquet(raw_root)
    return spark.read.parquet(raw_root).drop("landed_file", "delivery")
