"""Copies of people that name nobody."""

from __future__ import annotations

import base64
import hmac
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.payload import int_as_text

HIDDEN = ["first", "last", "street_name", "street_number", "postcode", "email", "username", "phone", "cell"]
MIN_SECRET = 16


def token(secret: bytes, column: str, value: str) -> str:
    """20 characters that stand for a value of a column: 120 bits of a keyed hash (HMAC-SHA-256)."""
    return base64.urlsafe_b64encode(hmac.digest(secret, f"{column}\0{value}".encode(), "sha256")[:15]).decode()


def pseudonymise(flat: DataFrame, secret: bytes) -> DataFrame:
    """Flat people with a token in place of every value of the ``HIDDEN`` columns; NULL stays NULL.

    Equal values of a column get equal tokens under one secret, in every run. Tokens of different columns can't be
    matched. They fit the shortest limit of the store's columns. Hashing runs in Python because a secret in a Spark
    expression would show in query plans and event logs. A secret under ``MIN_SECRET`` bytes is refused.
    """
    if len(secret) < MIN_SECRET:
        raise ValueError(f"the secret needs at least {MIN_SECRET} bytes")
    text = flat.withColumn("street_number", int_as_text(F.col("street_number")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = []
            for name, values in zip(batch.schema.names, batch.columns):
                if name in HIDDEN:
                    coded = values.dictionary_encode()
                    tokens = pa.array([token(secret, name, v) for v in coded.dictionary.to_pylist()], pa.string())
                    values = tokens.take(coded.indices)
                columns.append(values)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return text.mapInArrow(run, text.schema)
