"""Byte-level BPE encoding and decoding, using recursive queries in one in-process DuckDB database per partition."""

import base64
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from priceflow.functions.columns import to_column as as_column
from priceflow.llm import arrays
from priceflow.llm.corpus import text_or_empty

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The query runs one iteration per merge, so its cost is quadratic in word length.
MAX_QUERY_WORD_BYTES = 256
_MAX_QUERY_ROWS = 400_000

# Each row holds a token and the next token. Each iteration drops the left row of a word's lowest-rank pair and
# writes the merged token to both adjacent rows. A word with no mergeable pair is emitted once more, marked done.
_MERGE_PAIRS_SQL = """
with recursive state(word, place, token, follower, done) as (
    select word, place, token, follower, false from spelled
    union all (
        with best as (
            select word, min(merged::bigint << 32 | place) as choice
            from state join merges using (token, follower)
            where not done
            group by word
        ), chosen as (
            select word, (choice >> 32)::int as merged, (choice & 4294967295)::int as spot from best
        )
        select word,
               case when place > spot then place - 1 else place end,
               case when place = spot + 1 then merged else token end,
               case when place = spot - 1 then merged else follower end,
               spot is null
        from state left join chosen using (word)
        where not done and place is distinct from spot
    )
)
select word, token from state where done order by word, place
"""
_DECODE_TOKENS_SQL = """
select line, unhex(string_agg(digits, '' order by place)) as bytes, count(digits) = count(*) as known
from placed left join vocabulary using (token)
group by line
"""


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to ranks. A rank is both the token id and its merge priority."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a rank file with one base64 token and its rank per line. Executors do not need the file."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merges(self) -> pa.Table:
        """Build the merge table: every pair of tokens whose concatenation is also a token."""
        rank = self.ranks.get
        splits = (
            (rank(token[:i]), rank(token[i:]), rank(token))
            for token in self.ranks
            for i in range(1, len(token))
        )
        rules = np.array(
            [split for split in splits if None not in split], np.int32
        ).reshape(-1, 3)
        return pa.table(list(rules.T.copy()), ["token", "follower", "merged"])


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    decode_again: bool = False,
    output: str = "tokens",
) -> DataFrame:
    """Encode each text as token `ids`, without special tokens and without a shuffle.

    Each match of the vocabulary's pattern is a word. A word in the vocabulary becomes a single token; otherwise
    the leftmost lowest-rank pair is merged until no mergeable pair remains. With `decode_again`, the struct also
    holds the round-tripped bytes as `decoded`. A null or empty text has no ids. Only the text is read, so null
    ids and duplicate rows have no effect. Texts are encoded whole, so memory usage scales with the longest text.
    """
    merges = vocabulary.merges()
    splitter = _compile_split_pattern(vocabulary.pattern)

    def encode_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _connect_duckdb() as database:
            codec = _Codec(database, vocabulary, merges)
            for texts in batches:
                for ids in codec.encode(texts, splitter):
                    yield arrays.to_struct_array(
                        ids=ids,
                        **({"decoded": codec.decode(ids)} if decode_again else {}),
                    )

    return_type = "ids array<int>, decoded binary" if decode_again else "ids array<int>"
    return docs.withColumn(
        output, F.arrow_udf(encode_partition, return_type)(text_or_empty())
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids: Column | str = "ids",
    output: str = "decoded",
) -> DataFrame:
    """Decode arrays of token ids to bytes. A null array gives empty bytes; any unknown or null id gives null."""
    merges = vocabulary.merges()

    def decode_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _connect_duckdb() as database:
            codec = _Codec(database, vocabulary, merges)
            for batch in batches:
                for rows in arrays.blocks(arrays.list_offsets(batch), _MAX_QUERY_ROWS):
                    yield codec.decode(batch[rows])

    return df.withColumn(
        output, F.arrow_udf(decode_partition, "binary")(as_column(ids))
    )


@cache
def _compile_split_pattern(pattern: str) -> regex.Pattern:
    """Compile the pattern with tiktoken's letter and number classes, which may use an older Unicode than `regex`."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    ranks = {bytes([byte]): byte for byte in range(256)}
    for char_class in (r"\p{L}", r"\p{N}"):
        matched = "".join(regex.findall(char_class, all_chars))
        # A tiktoken encoder drops any characters that its pattern does not match.
        encoder = tiktoken.Encoding(
            char_class, pat_str=char_class, mergeable_ranks=ranks, special_tokens={}
        )
        unsupported = np.array(
            sorted(
                map(
                    ord,
                    set(matched)
                    - set(encoder.decode(encoder.encode_ordinary(matched))),
                )
            )
        )
        if len(unsupported):
            runs = np.split(unsupported, np.flatnonzero(np.diff(unsupported) > 1) + 1)
            excluded = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
            pattern = pattern.replace(
                char_class,
                f"[{char_class}--[[{excluded[0]}-{excluded[-1]}]&&[{excluded}]]]",
            )
    return regex.compile(pattern, regex.VERSION1)


def _connect_duckdb() -> "duckdb.DuckDBPyConnection":
    """Open an in-memory database with disk spilling disabled and one thread, to match the task's single core."""
    return duckdb.connect(config={"threads": 1, "temp_directory": ""})


class _Codec:
    def __init__(
        self,
        database: "duckdb.DuckDBPyConnection",
        vocabulary: Vocabulary,
        merges: pa.Table,
    ):
        self._database = database
        self._ranks = vocabulary.ranks
        self._has_usual_pattern = vocabulary.pattern == SPLIT_PATTERN
        self._spellings = pa.array(list(self._ranks), pa.binary())
        self._tokens = np.array(list(self._ranks.values()), np.int32)
        self._byte_tokens = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        database.from_arrow(merges).create("merges")
        # Hex-encode tokens because they may not be valid UTF-8 and DuckDB's string_agg only accepts text.
        vocab_relation = database.from_arrow(
            pa.table({"token": self._tokens, "bytes": self._spellings})
        )
        vocab_relation.select("token, hex(bytes) as digits").create("vocabulary")

    def encode(
        self, column: pa.Array, splitter: "regex.Pattern"
    ) -> Iterator[pa.ListArray]:
        """Yield token ids for each block of texts. Each distinct word in the column is encoded only once."""
        texts = [
            arrays.to_text_buffer(column[rows])
            for rows in arrays.blocks(
                arrays.to_text_buffer(column).bounds, _MAX_QUERY_ROWS
            )
        ]
        splits = [self._safe_cuts(block) for block in texts]
        pieces = pa.chunked_array(
            [
                arrays.TextBuffer(block.data, offsets).to_arrow()
                for block, offsets in zip(texts, splits)
            ]
        )
        pieces = pieces.dictionary_encode().combine_chunks()
        piece_tokens = self._encode_pieces(pieces.dictionary, splitter)
        start = 0
        for block, offsets in zip(texts, splits):
            block_tokens = piece_tokens.take(
                pieces.indices.slice(start, len(offsets) - 1)
            )
            yield _concat_list_segments(
                block_tokens, np.searchsorted(offsets, block.bounds)
            )
            start += len(offsets) - 1

    def decode(self, ids: pa.ListArray) -> pa.Array:
        offsets = arrays.list_offsets(ids)
        columns = {
            "line": arrays.owners(offsets),
            "place": np.arange(offsets[-1], dtype=np.int32),
            "token": ids.flatten(),
        }
        result = self._query(_DECODE_TOKENS_SQL, "placed", columns)
        decoded = [b""] * len(ids)
        for row_idx, content, all_ids_known in zip(*result.to_pydict().values()):
            decoded[row_idx] = content if all_ids_known else None
        return pa.array(decoded, pa.binary())

    def _safe_cuts(self, texts: arrays.TextBuffer) -> np.ndarray:
        """Find guaranteed word boundaries without the regex, so that it only has to run on distinct pieces.

        With `SPLIT_PATTERN`, a word always ends where ASCII whitespace follows a visible ASCII character
        or one from U+00C0 to U+07FF. With any other pattern, only text boundaries are known to be safe.
        """
        data = texts.data
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._has_usual_pattern:
            is_visible = (data[1:-1] - np.uint8(0x21) < 0x5E) | (
                data[:-2] - np.uint8(0xC3) < 0x1D
            )
            is_boundary[2:-1] = is_visible & ((data[2:] == 32) | (data[2:] == 10))
        is_boundary[texts.bounds] = True
        return np.flatnonzero(is_boundary).astype(np.int32)

    def _encode_pieces(
        self, pieces: pa.Array, splitter: "regex.Pattern"
    ) -> pa.ListArray:
        matches = [pa.array([], pa.list_(pa.string()))]
        for rows in arrays.blocks(arrays.to_text_buffer(pieces).bounds):
            block_matches = [
                splitter.findall(piece.decode(errors="replace"))
                for piece in pieces[rows].to_pylist()
            ]
            matches.append(pa.array(block_matches, pa.list_(pa.string())))
        matches = pa.concat_arrays(matches)
        words = matches.flatten().cast(pa.binary()).dictionary_encode()
        word_tokens = [pa.array([], pa.list_(pa.int32()))]
        for rows in arrays.blocks(
            arrays.to_text_buffer(words.dictionary).bounds, _MAX_QUERY_ROWS
        ):
            word_tokens.append(self._encode_words(words.dictionary[rows]))
        return _concat_list_segments(
            pa.concat_arrays(word_tokens).take(words.indices),
            arrays.list_offsets(matches),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = arrays.to_text_buffer(words)
        lengths = np.diff(offsets)
        vocab_idx = pc.index_in(words, self._spellings).fill_null(-1).to_numpy()
        in_vocab = np.flatnonzero(vocab_idx >= 0)
        short_words = np.flatnonzero(
            (vocab_idx < 0) & (lengths <= MAX_QUERY_WORD_BYTES)
        )

        tokens = self._byte_tokens[
            data[arrays.ranges(offsets[short_words], lengths[short_words])]
        ]
        positions = arrays.ranges(
            np.zeros_like(short_words), lengths[short_words]
        ).astype(np.int32)
        next_tokens = np.roll(np.where(positions > 0, tokens, -1), -1)
        word_idx = np.repeat(short_words, lengths[short_words]).astype(np.int32)
        columns = {
            "word": word_idx,
            "place": positions,
            "token": tokens,
            "follower": next_tokens,
        }
        merged = self._query(_MERGE_PAIRS_SQL, "spelled", columns)

        encoded = [
            (in_vocab, self._tokens[vocab_idx[in_vocab]]),
            (merged["word"].to_numpy(), merged["token"].to_numpy()),
        ]
        for word_idx in np.flatnonzero(
            (vocab_idx < 0) & (lengths > MAX_QUERY_WORD_BYTES)
        ):
            ids = _bpe_merge_long_word(words[word_idx].as_py(), self._ranks)
            encoded.append((np.full(len(ids), word_idx), np.array(ids, np.int32)))
        word_idx, tokens = map(np.concatenate, zip(*encoded))
        n_tokens = np.bincount(word_idx, minlength=len(words))
        return arrays.to_list_array(
            arrays.lengths_to_offsets(n_tokens),
            tokens[np.argsort(word_idx, kind="stable")],
        )

    def _query(
        self, sql: str, view_name: str, columns: dict[str, np.ndarray | pa.Array]
    ) -> pa.Table:
        return (
            self._database.register(view_name, pa.table(columns))
            .sql(sql)
            .to_arrow_table()
        )


def _concat_list_segments(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return arrays.to_list_array(arrays.list_offsets(lists)[offsets], lists.flatten())


def _bpe_merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges in the same order as the SQL query, using a heap to scale to megabyte-long words."""
    size = len(word)
    token_end = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    heap = [
        rank * size + pos
        for pos in range(size - 1)
        if (rank := ranks.get(word[pos : pos + 2])) is not None
    ]
    heapq.heapify(heap)

    def get_pair_rank(pos: int) -> int | None:
        return (
            ranks.get(word[pos : token_end[token_end[pos]]])
            if pos >= 0 and token_end[pos] < size
            else None
        )

    while heap:
        rank, pos = divmod(heapq.heappop(heap), size)
        if get_pair_rank(pos) == rank:
            right = token_end[pos]
            token_end[pos], token_end[right] = token_end[right], size + 1
            prev_start[token_end[pos]] = pos
            for left in (prev_start[pos], pos):
                if (rank := get_pair_rank(left)) is not None:
                    heapq.heappush(heap, rank * size + left)
    return [ranks[word[pos:end]] for pos, end in enumerate(token_end) if end <= size]
