"""Token counts of whole texts by greedy longest match over a public vocabulary.

A trie of the vocabulary with failure links reads each word once. When no piece
goes on with the next byte, the link leads to the place of the bytes that the
longest pieces so far leave over. How many pieces a link closes is computed
beforehand, so words are counted in linear time and no piece is ever built.
"""

from __future__ import annotations

import base64
from collections import deque

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from loglens.llm.words import with_text_columns

#: The split pattern that belongs to the rank files: short endings, then runs of letters, digits, other signs and spaces.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORDS = regex.compile(SPLIT).findall
REMEMBERED = 1 << 19


class Moves(dict):
    """Maps node * 256 + byte to the next node and the pieces closed on the way, failure links followed.

    The lowest `bits` bits of a value are the number of pieces, at most one for each
    byte of the longest piece.
    """

    def __init__(self, step: dict[int, int], link: list[int], closed: list[int], bits: int):
        super().__init__()
        self.step, self.link, self.closed, self.bits = step, link, closed, bits

    def __missing__(self, edge: int) -> int:
        node, byte, count = edge >> 8, edge & 255, 0
        while (below := self.step.get(node << 8 | byte)) is None:
            count += self.closed[node]
            node = self.link[node]
        self[edge] = move = below << self.bits | count
        return move


class PieceCounter(dict):
    """Maps a word to its number of pieces, and remembers up to REMEMBERED words."""

    def __init__(self, pieces: list[bytes]):
        """pieces must hold all 256 single bytes, so that every word can be split."""
        if len({p for p in pieces if len(p) == 1}) < 256:
            raise ValueError("the vocabulary lacks single bytes")
        super().__init__()
        self.next: dict[int, int] = {}  # node * 256 + byte -> node; 0 is the root
        whole = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                if (below := self.next.get(node << 8 | byte)) is None:
                    below = self.next[node << 8 | byte] = len(whole)
                    whole.append(False)
                node = below
            whole[node] = True
        self.bits = max(map(len, pieces)).bit_length()
        self.link, self.closed = [0] * len(whole), [0] * len(whole)
        children: list[list[tuple[int, int]]] = [[] for _ in whole]
        for edge, below in self.next.items():
            children[edge >> 8].append((edge & 255, below))
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for byte, below in children[node]:
                queue.append(below)
                if whole[below]:
                    self.closed[below] = 1
                    continue
                at, count = self.link[node], self.closed[node]
                while at << 8 | byte not in self.next:
                    count += self.closed[at]
                    at = self.link[at]
                self.link[below], self.closed[below] = self.next[at << 8 | byte], count
        self.moves = Moves(self.next, self.link, self.closed, self.bits)

    def count(self, word: bytes) -> int:
        """The number of pieces of a greedy longest match from the left."""
        moves, bits = self.moves, self.bits
        pieces = (1 << bits) - 1
        node = total = 0
        for byte in word:
            move = moves[node << 8 | byte]
            total += move & pieces
            node = move >> bits
        while node:
            total += self.closed[node]
            node = self.link[node]
        return total

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = n = self.count(word.encode())
        return n

    def count_text(self, text: str) -> int:
        return sum(map(self.__getitem__, WORDS(text)))

    def __reduce__(self) -> tuple:
        return _restore, (self.next, self.link, self.closed, self.bits)


def _restore(step: dict[int, int], link: list[int], closed: list[int], bits: int) -> PieceCounter:
    counter = PieceCounter.__new__(PieceCounter)
    counter.next, counter.link, counter.closed, counter.bits = step, link, closed, bits
    counter.moves = Moves(step, link, closed, bits)
    return counter


def read_ranks(path: str) -> list[bytes]:
    """The pieces of a rank file: one base64 piece and its rank in each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def with_token_counts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """docs with n_tokens, the pieces that each whole text takes.

    vocabulary is the path of a rank file, read by the driver and sent to each
    executor once; its size doesn't depend on docs. Null and empty texts have 0.
    """
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(read_ranks(vocabulary)))

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        count = counter.value.count_text
        return {"n_tokens": pa.array([count(t) if t else 0 for t in batch.column(text).to_pylist()], pa.int64())}

    return with_text_columns(docs, "n_tokens long", compute, text)
