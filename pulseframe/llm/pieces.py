"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The transducer is compiled from a model's pieces: the normaliser (a word marker
for each space and one at the start), a tree of the pieces and, for characters
that no piece holds, arcs to byte tokens. A text's encoding is the shortest path
through its composition with the transducer, in the tropical semiring: arc
weights add up along a path and the smallest sum wins.

Byte-pair models define a text's pieces by merging, not by weight. For them a
state also remembers the piece that led to it, and an arc exists only where merging
both pieces' characters would leave them side by side. One path is left, whose ids
are those that merging gives.

Where no piece crosses a place in the text, the shortest path passes through
it, so texts are cut there and each distinct part is solved once and remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "▁"
LITERAL = "\udfff"  # stands for a marker that is part of the text; no valid text has it
INFINITY = float("inf")
FIRST_CHARACTER = 1 << 30
REMEMBERED = 400_000  # parts that a task keeps the encodings of, and pairs of pieces


class Transducer:
    """Compiled from pieces, their scores and the ids of the 256 byte tokens.

    Scores of byte-pair models are merge ranks, not probabilities: of two
    neighbours that form a piece, those with the highest score merge first.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]):
        ranked = all(float(score).is_integer() for _, score in pieces.values())
        self.ranks = {piece: score for piece, (_, score) in pieces.items()} if ranked else None
        worst = max([-score for _, score in pieces.values()], default=1.0)
        self.longest = max(map(len, pieces), default=0)
        self.byte_ids, self.byte_cost = byte_ids, worst + 10.0
        self.bytes_of = {i: p.replace(MARKER, " ").encode("utf-8") for p, (i, _) in pieces.items()}
        self.bytes_of |= {i: bytes([b]) for b, i in enumerate(byte_ids)}
        # Nodes: children by character and, under the empty text, the id of the piece that ends here.
        self.tree: dict = {}
        self.cost = {number: 0.0 if ranked else -score for number, score in pieces.values()}
        for piece, (number, _) in pieces.items():
            node = self.tree
            for character in piece:
                node = node.setdefault(character, {})
            node[""] = number
        self.numbers = {piece: number for piece, (number, _) in pieces.items()}
        self.names, self.spelled = {number: piece for piece, number in self.numbers.items()}, frozenset(byte_ids)
        ends: dict[str, set[int]] = {}
        for piece in pieces:
            ends.setdefault(piece[-1:], set()).add(len(piece))
        self.sizes = {character: sorted(found, reverse=True) for character, found in ends.items()}
        # A marker starts a part unless pieces go on across it; so does a character that no longer piece holds.
        joined = {c for p in pieces if len(p) > 1 for c in p} - {MARKER}
        inner = any(MARKER in p.lstrip(MARKER) for p in pieces)
        some = "".join(map(re.escape, sorted(joined))) or "\0"
        self.parts = re.compile("(?s).+" if inner else f"{MARKER}+[{some}]*|[{some}]+|[^{MARKER}{some}]")
        self.known: dict[str, tuple[int, ...]] = {}
        self.neighbours: dict[int, bool] = {}

    @classmethod
    def load(cls, path: str) -> Transducer:
        """Compile a model file; its control and unknown pieces never stand for text."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        numbers = range(model.get_piece_size())
        pieces = {model.id_to_piece(i): (i, model.get_score(i)) for i in numbers
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        return cls(pieces, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "neighbours": {}}

    def _spell(self, character: str) -> tuple[int, ...]:
        """Byte tokens of a character."""
        own = MARKER if character == LITERAL else character
        return tuple(self.byte_ids[b] for b in own.encode("utf-8", "surrogatepass"))

    def side_by_side(self, left: str, right: str) -> bool:
        """Whether merging the characters of both, the highest score first and the leftmost on ties, ends with them."""
        found, ranks, border = list(left + right), self.ranks, len(left)
        scores = [ranks.get(a + b, -INFINITY) for a, b in zip(found, found[1:], strict=False)]
        starts = list(range(len(found)))
        while scores:
            best = max(scores)
            if best == -INFINITY:
                break
            at = scores.index(best)
            if starts[at] < border <= starts[at + 1]:
                return False
            found[at] += found.pop(at + 1)
            del starts[at + 1], scores[at]
            if at:
                scores[at - 1] = ranks.get(found[at - 1] + found[at], -INFINITY)
            if at < len(scores):
                scores[at] = ranks.get(found[at] + found[at + 1], -INFINITY)
        return len(found) == (2 if left else 1)

    def shortest_path(self, part: str) -> tuple[int, ...]:
        """Token ids of the lightest path over normalised text."""
        n, cost, ranked, neighbours = len(part), self.cost, self.ranks is not None, self.neighbours
        weights, arcs = [0.0] + [INFINITY] * n, [(0, 0)] * (n + 1)  # the lightest way to each place and its last arc
        for start in range(n):
            here, node, end = weights[start], self.tree, start
            before, last = arcs[start]
            if ranked and last.__class__ is tuple:  # a character that is no piece is known by its own number
                last = FIRST_CHARACTER + ord(part[before])
            for character in part[start:start + self.longest]:
                node = node.get(character)
                if node is None:
                    break
                end += 1
                if weights[end] <= here or "" not in node:
                    continue
                number = node[""]
                weight = here + cost[number]
                if weight >= weights[end]:
                    continue
                if ranked:
                    fits = neighbours.get(last << 32 | number)
                    if fits is None:
                        fits = neighbours[last << 32 | number] = self.side_by_side(part[before:start], part[start:end])
                    if not fits:
                        continue
                weights[end], arcs[end] = weight, (start, number)
            if weights[start + 1] == INFINITY:  # bytes weigh more than any piece
                spelled = self._spell(part[start])
                weights[start + 1], arcs[start + 1] = here + self.byte_cost * len(spelled), (start, spelled)
        ids = []
        while n:
            n, token = arcs[n]
            ids += reversed(token) if isinstance(token, tuple) else (token,)
        return tuple(reversed(ids))

    def path_from_start(self, part: str) -> tuple[int, ...]:
        """As ``shortest_path``, for byte-pair models and short parts.

        Only one piece can come last, and what leads to it is the path of a shorter
        part, which many parts share. So the search goes backwards and remembers.
        """
        found = self.known.get(part)
        if found is not None:
            return found
        n, neighbours = len(part), self.neighbours
        for size in self.sizes.get(part[-1], ()):
            number = self.numbers.get(part[n - size:]) if size <= n else None
            if number is None:
                continue
            before = self.path_from_start(part[:n - size]) if size < n else ()
            last = before[-1] if before else 0
            if last in self.spelled:
                last = FIRST_CHARACTER + ord(part[n - size - 1])
            fits = neighbours.get(last << 32 | number)
            if fits is None:
                left = self.names.get(last) or part[n - size - 1:n - size]
                fits = neighbours[last << 32 | number] = self.side_by_side(left if before else "", part[n - size:])
            if fits:
                found = (*before, number)
                break
        else:
            found = (self.path_from_start(part[:-1]) if n > 1 else ()) + self._spell(part[-1])
        self.known[part] = found
        return found

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a text; null and empty texts have none."""
        known, ids = self.known, []
        # The marker's own character goes by its bytes, so that it decodes to itself.
        normal = MARKER + text.replace(MARKER, LITERAL).replace(" ", MARKER) if text else ""
        for part in self.parts.findall(normal):
            found = known.get(part)
            if found is None:
                if len(known) + len(self.neighbours) >= REMEMBERED:
                    known.clear()
                    self.neighbours.clear()
                if len(part) > 40:
                    found = self.shortest_path(part)
                elif self.ranks is not None:
                    found = self.path_from_start(part)
                else:
                    found = known[part] = self.shortest_path(part)
            ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` spell; exactly the one that was encoded."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids (ARRAY<INT>) and round_trip of every row of ``docs`` (doc_id, text).

    round_trip tells whether decoding the ids gave the text again (null counts as empty).
    """
    shared = docs.sparkSession.sparkContext.broadcast(Transducer.load(model_path))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                ids, ends, exact = [], [0], []
                for text in part.column(1):
                    text = text.as_py() or ""
                    own = coder.encode(text)
                    exact.append(coder.decode(own) == text)
                    ids.append(np.array(own, np.int32))
                    ends.append(ends[-1] + len(own))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(exact)],
                                                 ["doc_id", "ids", "round_trip"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        each, "doc_id bigint, ids array<int>, round_trip boolean")


def piece_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents with the piece model in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
