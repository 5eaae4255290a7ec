"""Pack token ids of documents into fixed-length training sequences.

Texts are tokenised, documents longer than a sequence are split without loss,
and the parts are packed best-fit-decreasing: the longest first, each into the
sequence with the least room that still holds it. A segment tree over the
amounts of free room finds that sequence in logarithmic time.

Each task packs what it reads in blocks of ``BLOCK`` tokens, so memory is bounded,
nothing is shuffled, and at most a few sequences a block stay partly empty.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LENGTH = 2048
BLOCK = 1 << 21
# How the vocabulary's byte-pair encoding splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SCHEMA = ("ids binary, segment_ends array<int>, positions binary, doc_ids array<bigint>, "
          "doc_offsets array<bigint>")


class Room:
    """Counts of sequences by free room, in a segment tree: finds the least room that is enough."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.counts = [0] * (2 * self.leaves)

    def add(self, room: int, n: int) -> None:
        at = room + self.leaves
        while at:
            self.counts[at] += n
            at >>= 1

    def least(self, size: int) -> int | None:
        """The smallest free room of at least ``size``, or None."""
        at = size + self.leaves
        if self.counts[at]:
            return size
        while at > 1:
            if not at & 1 and self.counts[at + 1]:  # the nearest subtree to the right with a sequence
                at += 1
                while at < self.leaves:
                    at = 2 * at if self.counts[2 * at] else 2 * at + 1
                return at - self.leaves
            at >>= 1
        return None


def pack(sizes: list[int], length: int) -> list[list[int]]:
    """Best-fit-decreasing: numbers of the parts in each sequence, in the order they were put there."""
    room, open_rows, rows = Room(length), [[] for _ in range(length + 1)], []
    for part in sorted(range(len(sizes)), key=lambda p: (-sizes[p], p)):
        free = room.least(sizes[part])
        if free is None:
            free, row = length, len(rows)
            rows.append([])
        else:
            row = open_rows[free].pop()
            room.add(free, -1)
        rows[row].append(part)
        open_rows[free - sizes[part]].append(row)
        room.add(free - sizes[part], 1)
    return rows


def byte_pair_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its id a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """Encodes any text; strings that look like special tokens are ordinary text."""
    usual, whole = (tiktoken.Encoding("ranks", pat_str=p, mergeable_ranks=ranks, special_tokens={})
                    for p in (SPLIT, "(?s).+"))
    blank = re.compile(r"\s{100000}")

    def encode(text: str) -> list[int]:
        if not blank.search(text):
            return usual.encode_ordinary(text)
        # The tokeniser's own splitting overflows its stack on a million blanks in a row.
        return [i for part in regex.findall(SPLIT, text) for i in whole.encode_ordinary(part)]

    return encode


def _sequences(parts: list[tuple[int, int, np.ndarray]], length: int, filler: int) -> pd.DataFrame:
    out = []
    for row in pack([len(ids) for _, _, ids in parts], length):
        ids, positions = np.full(length, filler, "<u4"), np.zeros(length, "<u4")
        at, ends = 0, []
        for part in row:
            n = len(parts[part][2])
            ids[at:at + n], positions[at:at + n] = parts[part][2], np.arange(n)
            at += n
            ends.append(at)
        out.append((ids.tobytes(), ends, positions.tobytes(), [parts[p][0] for p in row], [parts[p][1] for p in row]))
    return pd.DataFrame(out, columns=["ids", "segment_ends", "positions", "doc_ids", "doc_offsets"])


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], length: int = LENGTH) -> DataFrame:
    """Sequences of ``length`` token ids from every row of ``docs`` (doc_id, text).

    One row per sequence: ``ids`` (little-endian 32-bit; the free id after the
    last rank fills the rest), ``segment_ends`` (cumulative lengths of the
    segments), ``positions`` (32-bit, from 0 in each segment), and per segment
    ``doc_ids`` and ``doc_offsets`` (its first token's place in the document).
    Null and empty texts have no tokens and appear in no sequence; every other
    document can be put together again from its segments. Strings that look
    like special tokens are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(shared.value)
        parts, held, filler = [], 0, max(shared.value.values()) + 1
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.array(encode(text or ""), "<u4")
                parts += [(doc_id, at, ids[at:at + length]) for at in range(0, len(ids), length)]
                held += len(ids)
                if held >= BLOCK:
                    yield _sequences(parts, length, filler)
                    parts, held = [], 0
        if parts:
            yield _sequences(parts, length, filler)

    return docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)).alias("doc_id"), "text").mapInPandas(
        each, SCHEMA)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents with the byte-level vocabulary in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    ranks = byte_pair_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks)
