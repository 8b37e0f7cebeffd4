"""Count byte-level byte-pair encoding (BPE) tokens without materialising them.

Each pre-token starts as a linked list of single bytes. A min-heap selects the lowest-ranked adjacent pair to merge
until no mergeable pairs remain. The token count is the number of bytes minus the number of merges.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from starwright import filesystem
from starwright.llm.frames import with_fields
from starwright.llm.words import decode_texts, iter_text_chunks, to_utf8_bytes

# Unicode White_Space characters. A pre-token never continues from non-whitespace into whitespace.
_SPACE = r"\t-\r \x85\xa0\U00001680\U00002000-\U0000200a\U00002028\U00002029\U0000202f\U0000205f\U00003000"
# A run of Latin-1 letters followed by an ASCII character is a single pre-token in every Unicode version.
_PLAIN_PIECE = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]++(?![^\x00-\x7f])")
_CHUNK = re.compile(f"{_PLAIN_PIECE.pattern}|[{_SPACE}]*+[^{_SPACE}]+|[{_SPACE}]+")

# Each task caches token counts for up to this many short chunks (about 60 MB), then clears the cache.
_REMEMBERED = 600_000
_MAX_CACHED_LENGTH = 32

# Sentinel for a missing symbol. Valid symbol ids are smaller: raw bytes first, then merge results.
_NO_SYMBOL = (1 << 24) - 1


@dataclass(frozen=True)
class Vocabulary:
    """BPE merge ranks keyed by ``left << 24 | right``, the merged symbol for each rank, and the special tokens.

    A special token counts as one token wherever it appears.
    """

    ranks: Mapping[int, int]
    results: Sequence[int]
    specials: Sequence[str] = ()

    @classmethod
    def of_merges(
        cls, merges: Iterable[tuple[bytes, bytes]], specials: Sequence[str] = ()
    ) -> Vocabulary:
        """Build a vocabulary from merge pairs ordered by rank."""
        symbol_ids = {bytes([byte]): byte for byte in range(256)}
        ranks = {}
        results = []
        for rank, pair in enumerate(merges):
            left, right, merged = (
                symbol_ids.setdefault(part, len(symbol_ids))
                for part in (*pair, b"".join(pair))
            )
            ranks[left << 24 | right] = rank
            results.append(merged)
        return cls(ranks, results, specials)


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a vocabulary from a ``tokenizers`` JSON file, rejecting unsupported settings that affect token counts."""
    config = json.loads(filesystem.read_text(spark, path))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_byte_level = (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    )
    unsupported_settings = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if not is_byte_level or any(unsupported_settings):
        raise ValueError(f"{path} is not a plain byte-level byte-pair encoding")
    # The file stores printable bytes as is and maps the rest, in order, to code points starting at 256.
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    byte_decoder = dict(enumerate(unprintable, start=256))
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = (
        tuple(part.translate(byte_decoder).encode("latin-1") for part in pair)
        for pair in pairs
    )
    return Vocabulary.of_merges(merges, [token["content"] for token in added_tokens])


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each ``text``, without a shuffle.

    No BOS/EOS tokens are added and texts are not truncated. Null texts are treated as empty, and invalid UTF-8 is
    tokenised as the replacement character. Each input row produces one output row.
    """
    broadcast_merges = documents.sparkSession.sparkContext.broadcast(
        (vocabulary.ranks, vocabulary.results)
    )
    sorted_specials = sorted(vocabulary.specials, key=len, reverse=True)
    special_pattern = re.compile("|".join(map(re.escape, sorted_specials)) or "(?!)")

    @F.arrow_udf("bigint")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = _build_token_counter(*broadcast_merges.value, special_pattern)
        for texts in batches:
            yield pa.array(
                [
                    count(text)
                    for _, chunk in iter_text_chunks(texts)
                    for text in decode_texts(chunk)
                ],
                pa.int64(),
            )

    n_bytes = F.octet_length(to_utf8_bytes()).cast("bigint")
    return with_fields(
        documents,
        F.struct(
            n_bytes.alias("n_bytes"), token_count(to_utf8_bytes()).alias("n_tokens")
        ),
    )


def merged_length(
    pre_token: bytes, ranks: Mapping[int, int], results: Sequence[int]
) -> int:
    """Count the symbols left in ``pre_token`` after applying all merges in rank order, leftmost first on ties."""
    # The trailing sentinel marks both ends of the linked list and is never part of a merge.
    symbols = [*pre_token, _NO_SYMBOL]
    get_rank = ranks.get
    prev_indices = [*range(-1, len(pre_token))]
    next_indices = [*range(1, len(pre_token) + 1)]
    # Each heap entry packs a pair's rank into the high bits and its left symbol's index into the low 32 bits.
    heap = [
        rank << 32 | left
        for left in range(len(pre_token) - 1)
        if (rank := get_rank(symbols[left] << 24 | symbols[left + 1])) is not None
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        entry = heappop(heap)
        rank, left = entry >> 32, entry & 0xFFFFFFFF
        right = next_indices[left]
        # An entry is stale if either of its symbols has been merged since it was pushed.
        if get_rank(symbols[left] << 24 | symbols[right]) != rank:
            continue
        symbols[left], symbols[right] = results[rank], _NO_SYMBOL
        prev_idx = prev_indices[left]
        next_idx = next_indices[right]
        next_indices[left], prev_indices[next_idx] = next_idx, left
        num_merges += 1
        if (rank := get_rank(symbols[prev_idx] << 24 | symbols[left])) is not None:
            heappush(heap, rank << 32 | prev_idx)
        if (rank := get_rank(symbols[left] << 24 | symbols[next_idx])) is not None:
            heappush(heap, rank << 32 | left)
    return len(pre_token) - num_merges


class _BoundedCache(dict):
    """Size-bounded memoisation cache for ``count``. Cache hits do not execute any Python code."""

    def __init__(self, count: Callable[[str], int]):
        super().__init__()
        self._count = count

    def __missing__(self, text: str) -> int:
        count = self._count(text)
        if len(text) <= _MAX_CACHED_LENGTH:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[text] = count
        return count


def _build_token_counter(
    ranks: Mapping[int, int], results: Sequence[int], special_pattern: re.Pattern
) -> Callable[[str], int]:
    # Chunks that miss the fast path need the library's pre-tokenizer, because its Unicode tables define what a letter is.
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str

    def count_chunk_tokens(chunk: str) -> int:
        if _PLAIN_PIECE.fullmatch(chunk):
            return merged_length(chunk.encode(), ranks, results)
        return sum(
            merged_length(chunk[start:end].encode(), ranks, results)
            for _, (start, end) in pre_tokenize(chunk)
        )

    get_cached_count = _BoundedCache(count_chunk_tokens).__getitem__

    def count_text_tokens(text: str) -> int:
        parts = special_pattern.split(text)
        return (
            len(parts)
            - 1
            + sum(sum(map(get_cached_count, _CHUNK.findall(part))) for part in parts)
        )

    return count_text_tokens
