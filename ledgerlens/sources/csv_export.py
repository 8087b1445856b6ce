"""CSV exports that read back to the same rows.

Exports are written by the executors as a folder of part files (never
gathered into one task): UTF-8, one header line per part, comma separators,
fields holding a comma, quote or line break quoted with inner quotes
doubled, NULL as an empty field, outer spaces and accents kept, and booleans
written ``True`` / ``False``. Fields may hold line breaks, so a part file can't be
split among readers; parts are kept small instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_FILE = 500_000  # about 100 MB of transactions

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def _booleans_as_words(df: DataFrame) -> DataFrame:
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.BooleanType):
            c = F.when(c, F.lit("True")).when(~c, F.lit("False")).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder at ``path`` (replacing it)."""
    _booleans_as_words(df).write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its declared types. NULL is stored as nothing
    and empty text as ``""``, so both survive."""
    return spark.read.schema(schema).options(**CSV_OPTIONS | {"nullValue": "\0"}).option("multiLine", "true").option("mode", "FAILFAST").csv(path)
