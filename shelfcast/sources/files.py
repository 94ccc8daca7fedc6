"""Delivered text files (CSV, TSV, JSON lines) as typed records.

Every field is read as text and then converted, so a value that does not fit
its type marks its record as malformed and leaves the other fields as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEPARATORS = {"csv": ",", "tsv": "\t"}
SALE_FIELDS = {"product_id": "bigint", "sale_date": "date", "quantity": "bigint", "revenue": "decimal(18,2)",
               "channel": "string"}
PRODUCT_FIELDS = {"sku": "string", "name": "string", "category": "string", "unit_cost": "decimal(18,2)",
                  "selling_price": "decimal(18,2)", "supplier_id": "bigint"}


def text_options(file_format: str) -> dict[str, str | bool]:
    """Options under which separated text keeps quotes, line breaks and outer spaces, for readers and writers."""
    return {"sep": SEPARATORS[file_format], "header": True, "quote": '"', "escape": '"', "lineSep": "\n",
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_files(spark: SparkSession, path: str, file_format: str, fields: dict[str, str]) -> DataFrame:
    """(file_format, fields, status) of every record; status is ``malformed`` if a field does not fit its type, else ``ok``.

    Empty text is null. Separated text needs a header line, and its columns in the order of ``fields``.
    """
    reader = spark.read.schema(", ".join(f"{name} string" for name in fields))
    raw = (reader.json(path) if file_format == "json" else
           reader.options(**text_options(file_format), multiLine=True).csv(path))
    given = {name: F.nullif(F.col(name), F.lit("")) for name in fields}
    typed = {name: given[name].try_cast(kind) for name, kind in fields.items()}
    misfit = F.lit(False)
    for name in fields:
        misfit = misfit | (given[name].isNotNull() & typed[name].isNull())
    return raw.select(F.lit(file_format).alias("file_format"), *(typed[name].alias(name) for name in fields),
                      F.when(misfit, "malformed").otherwise("ok").alias("status"))
