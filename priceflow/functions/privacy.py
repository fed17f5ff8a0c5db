"""Pseudonymization of personal identifiers with a keyed hash."""

import hmac

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


class MissingSecretError(ValueError):
    """Raised when personal data must be pseudonymized but no secret key is set."""


def require_secret(secret: str) -> None:
    """Reject an empty secret, since the tax ID space is small enough to brute-force an unkeyed hash."""
    if not secret:
        raise MissingSecretError("the secret that hides tax ids must not be empty")


def pseudonymize(identifier: Column, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA256 of an identifier, preserving nulls.

    The key is captured in the UDF closure. An implementation based on `sha2` would need it as a literal,
    exposing it in every query plan and event log.
    """
    require_secret(secret)
    key = secret.encode()

    @F.pandas_udf(StringType())
    def keyed_hash(values: pd.Series) -> pd.Series:
        return values.map(
            lambda value: hmac.digest(key, value.encode(), "sha256").hex(),
            na_action="ignore",
        )

    return keyed_hash(identifier)
