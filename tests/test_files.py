"""Delivered files come back as they were written; the rows are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest
from shelfcast.sources.files import PRODUCT_FIELDS, read_files, text_options

ODD = ["007", " Café, \"Große\" ", "tab\there", "two\nlines", "win\r\ndows", "back\\slash\\", '"', "#x", None]


@pytest.mark.parametrize("file_format", ["csv", "tsv", "json"])
def test_text_survives_the_round_trip(spark, workdir, file_format):
    rows = [(t, t, "x", Decimal("1.50"), None, i) for i, t in enumerate(ODD)]
    sent = spark.createDataFrame(rows, ", ".join(f"{k} {v}" for k, v in PRODUCT_FIELDS.items()))
    if file_format == "json":
        sent.write.json(f"{workdir}/files")
    else:
        sent.write.options(**text_options(file_format), quoteAll=True).csv(f"{workdir}/files")
    got = read_files(spark, f"{workdir}/files", file_format, PRODUCT_FIELDS).orderBy("supplier_id").collect()
    assert [tuple(r)[1:-1] for r in got] == rows and {r["status"] for r in got} == {"ok"}
