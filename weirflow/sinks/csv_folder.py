"""CSV folder sink with header rows and lossless round trips."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from weirflow.functions.values import UTC_TIMESTAMP_OPTIONS

# RFC 4180 quoting. Null is an empty field and '' is a pair of quotes; there are no sentinel values.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **UTC_TIMESTAMP_OPTIONS,
}


def csv_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that appends each micro-batch to the folder exactly once."""
    return (
        stream_df.writeStream.outputMode("append")
        .format("csv")
        .options(**_CSV_OPTIONS, path=path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the rows written by `csv_writer`."""
    # The reader parses `nullValue` ('' by default) as null. Use a value that cannot occur in the
    # data so that empty strings are preserved.
    options = {**_CSV_OPTIONS, "multiLine": "true", "nullValue": uuid.uuid4().hex}
    return spark.read.schema(schema).options(**options).csv(path)
