"""Synthetic text data and helpers for the corpus tests."""

import hashlib
import random
import re

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "\x00",
    "no\u00a0break\u2003and\u0085wide\u3000spaces \x1c\x1f stay",
    "\u212aelvin İstanbul ÉCOLE école e\u0301 😀😀 漢字",
    "\n\nline\r\nline\nline\r\n\nline",
]
# Two words crafted to collide under an unkeyed word hash.
HASH_COLLISION_PAIR = ("abcdefghijklmnop", "vsmmpwajt:1,708)")


def assign_ids(rows) -> list[tuple]:
    return [
        row if isinstance(row, tuple) else (row_id, row)
        for row_id, row in enumerate(rows)
    ]


def generate_words(seed: object, count: int, num_suffixes: int = 10**6) -> list[str]:
    rng = random.Random(seed)
    return [f"{rng.choice('aBcé')}{rng.randrange(num_suffixes)}" for _ in range(count)]


def generate_text(seed: object, count: int, num_suffixes: int = 10**6) -> str:
    return " ".join(generate_words(seed, count, num_suffixes))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(sequence, width: int) -> list[tuple]:
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
    ]


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def count_shuffles_with_column(column_name, plan):
    """Count the shuffle exchanges in a formatted physical plan whose input includes the given column."""
    return len(re.findall(rf"\) Exchange\nInput .*[\[ ]{column_name}#", plan))
