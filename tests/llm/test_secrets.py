"""All keys, passwords and tokens in this module are synthetic test data."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from priceflow.llm import randomness
from tests.building import read_table
from tests.llm.texts import sha256

SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
NAMES = [
    "AbstractSingletonProxyFactoryBean",
    "getUserAccountBalanceForCurrentMonth",
    "MAXIMUM_NUMBER_OF_OPEN_FILES_2",
    "usr/local/lib/python3/site/packages",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "a1a1a1a1a1a1a1a1a1a1a1a1z",
]


def reference_secret_scan(doc_id, text):
    spans = sorted(
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = {
        f"n_{kind}": sum(span[2] == kind for span in spans) for kind in SECRET_RULES
    }
    return {
        "doc_id": doc_id,
        **counts,
        "base_sha256": sha256(serialized_spans),
        "spans": serialized_spans,
    }


def keys(encoding, length, count):
    rng = random.Random(f"{encoding} {length}")
    return [
        "".join(rng.choices("".join(randomness.ENCODINGS[encoding]), k=length))
        for _ in range(count)
    ]


@pytest.mark.parametrize("encoding", ["hex", "base64"])
def test_random_key_rejection_rate_is_near_significance_level(frame, encoding):
    tokens_df = frame("token string", [(key,) for key in keys(encoding, 40, 1500)])
    p_values = (
        tokens_df.select(
            randomness.randomness_p_values(F.col("token"), F.lit(encoding)).alias("p")
        )
        .select("p.*")
        .toArrow()
    )
    assert all(
        0.02 < (column.to_numpy() < 0.05).mean() < 0.08 for column in p_values.columns
    )
