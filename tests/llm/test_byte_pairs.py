import itertools
import random

import pytest
import tiktoken

from priceflow.llm import byte_pairs, queries
from tests.building import read_table
from tests.comparing import assert_same_rows, collect_column
from tests.llm.texts import EDGE_CASE_TEXTS, assign_ids, generate_text, sha256

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, folder_of, tiny_dir):
    rng = random.Random(1)
    parts = [*"  \n\t\r\x0b\x1c\x00\x7f\x85\xa0\u1680\u2003\u200b\u2028\u3000\ufeff"]
    parts += [*"aàÅß1²٣.-'漢😀\u0301", "'s", "'LL", "the"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)),
        *[
            "<|endoftext|>",
            "a" * 255,
            "a" * 256,
            "a" * 257,
            "-" * 1001,
            " " * 700 + "x",
            "漢字" * 3000,
        ],
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=30_000)),
        generate_text(1, 80_000),
        *(row["text"] for row in read_table(tiny_dir, "documents")),
    ]
    rows = [*assign_ids(texts), (None, "no id"), (3, "twice"), (3, "twice")]
    encoder = make_tiktoken_encoder(queries.load_default_vocabulary())
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(token_ids),
            "ids_sha256": sha256(" ".join(map(str, token_ids))),
            "decoded_sha256": sha256(text or ""),
        }
        for doc_id, text in rows
        for token_ids in [encoder.encode_ordinary(text or "")]
    ]
    assert_same_rows(queries.bpe_round_trip(spark, folder_of(rows)), expected)


def test_character_classes_match_tiktoken_for_all_code_points(documents):
    """Token ids reveal the character class: `1` merges only with a number, and `'s` splits only after a symbol."""
    vocabulary = byte_pairs.Vocabulary(
        BYTE_RANKS
        | {b"'s": 256}
        | {b"1" + byte: 257 + rank for byte, rank in BYTE_RANKS.items()}
    )
    chars = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"1{char}'s\n" for char in batch)
        for batch in itertools.batched(chars, 5000)
    ]
    encoded = (
        byte_pairs.encode(documents(texts).repartition(8), vocabulary)
        .select("doc_id", "tokens.*")
        .toArrow()
    )
    assert collect_column(encoded.sort_by("doc_id"), "ids") == make_tiktoken_encoder(
        vocabulary
    ).encode_ordinary_batch(texts)


def test_encode_supports_custom_pattern_and_arbitrary_ranks(documents):
    rng = random.Random(2)
    tokens = sorted(
        {"".join(rng.choices("ab ", k=rng.randrange(2, 6))).encode() for _ in range(80)}
    )
    ranks = dict(zip(tokens, rng.sample(range(256, 999), len(tokens))))
    vocabulary = byte_pairs.Vocabulary(BYTE_RANKS | ranks, r"[^,]+|,")
    texts = [
        *map(bytes.decode, tokens),
        *("".join(rng.choices("ab ", k=size)) + ",a" for size in range(0, 400, 7)),
    ]
    encoded_df = (
        byte_pairs.encode(documents(texts), vocabulary)
        .orderBy("doc_id")
        .select("tokens.*")
    )
    assert collect_column(encoded_df, "ids") == make_tiktoken_encoder(
        vocabulary
    ).encode_ordinary_batch(texts)


def test_decode_preserves_order_and_returns_null_for_unknown_ids(frame):
    vocabulary = byte_pairs.Vocabulary(BYTE_RANKS | {b"ab": 256})
    encoded_df = frame(
        "line int, ids array<int>",
        list(enumerate([[256, 0xC3, 97], [], None, [97, 999], [97, None]])),
    )
    decoded_df = byte_pairs.decode(encoded_df.coalesce(1), vocabulary).orderBy("line")
    assert collect_column(decoded_df, "decoded") == [b"ab\xc3a", b"", b"", None, None]


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        byte_pairs.Vocabulary({b"a": 0})
