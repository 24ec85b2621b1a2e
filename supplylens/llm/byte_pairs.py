"""Byte-level BPE with a segment tree that holds the leftmost minimum pair rank.

The leaves of a piece's tree are its byte positions. A leaf holds the rank of the pair that
starts there. Each merge reads the root, walks down to the leftmost leaf with that rank and
updates three leaves: the merged one, its left neighbour and the one that is gone.
"""

from __future__ import annotations

import base64
import hashlib
import re
import weakref
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from supplylens.llm.texts import map_columns

#: Splits text into the pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = np.int64(1 << 40)
#: Shorter pieces are merged side by side, as many at a time as fill this many leaves.
_SHORT, _LEAVES = 64, 1 << 17
#: Words remembered by a worker that encodes by ranks. They take about 160 bytes each.
_REMEMBERED = 400_000
#: A space that has white space on both sides, or is the last of several: no safe place to cut.
_INSIDE = re.compile(r"\s (?:\s|\Z)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of base64 tokens, one a line with its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class WordMemory:
    """Encodes whole texts by words, and remembers the ids of short words.

    Texts are cut before single spaces, where no piece can span the cut. A text with runs of
    white space around a space is one word. Words that recur outlive those seen only long ago;
    about ``most`` are remembered.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], most: int | None = None) -> None:
        self.encode, self.most = encode, most or _REMEMBERED
        #: Ids of words with the space before them, by the word alone: of late, and from before that.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        firsts, rests = [], []
        for text in texts:
            text = text or ""
            first, space, rest = (text, "", "") if _INSIDE.search(text) else text.partition(" ")
            firsts.append(first), rests.append(rest if space else None)
        split = pc.split_pattern(pa.array(rests, pa.large_string()), " ")
        coded = split.flatten().dictionary_encode()
        ids = pa.array(self._ids_of(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        joined = pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids.take(coded.indices)), pa.scalar(b"", pa.large_binary()))
        return [first + rest for first, rest in zip(self.encode(firsts), joined.to_pylist())]

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words, each with a space before it."""
        if len(self.known) > self.most // 2:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        new = set(words).difference(known)
        again = new.intersection(older)
        known.update((w, older[w]) for w in again)
        new = list(new - again)
        known.update(zip(new, self.encode([" " + w for w in new])))
        out = [known[w] for w in words]
        for word in new:
            if len(word) > _SHORT:
                del known[word]
        return out


class BytePairs:
    """Encodes pieces by ranks, where a token's rank is its id.

    Workers get it as a broadcast: it keeps its words from task to task, and its memory is free again once
    a worker goes on with work that doesn't use it.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        import regex

        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.single = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int64)
        if (self.single < 0).any():
            raise ValueError("the ranks must hold every single byte")
        pairs = {
            (left << 20) | right: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        }
        self.pair_rank = pairs
        self.keys = np.array(sorted(pairs) + [1 << 60], np.int64)
        self.values = np.array([pairs[int(k)] for k in self.keys[:-1]] + [int(_NONE)], np.int64)
        self.pieces = regex.compile(PATTERN).findall
        # Not a cycle of references, which would outlive the last use.
        own = weakref.proxy(self)
        self.memory = WordMemory(lambda words: own._encode_words(words))

    def __reduce__(self) -> tuple:
        return BytePairs, (self.ranks,)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each whole text's ids as little-endian unsigned 32-bit integers."""
        return self.memory(texts)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of ids; an id below 0 forms none."""
        key = np.where((left < 0) | (right < 0), -1, (left << 20) | right)
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.values[at], _NONE)

    def _merge_short(self, pieces: list[bytes], size: int) -> list[list[int]]:
        """Merges pieces of at most ``size`` bytes, a power of two: one tree each, all in step."""
        count, lengths = len(pieces), np.array([len(p) for p in pieces])
        data = np.frombuffer(b"".join(p.ljust(size, b"\0") for p in pieces), np.uint8).reshape(count, size)
        ids = np.full((count, size + 1), -1, np.int64)
        ids[:, :size] = np.where(np.arange(size) < lengths[:, None], self.single[data], -1)
        after = np.tile(np.minimum(np.arange(1, size + 2), size), (count, 1))
        before = np.tile(np.arange(-1, size), (count, 1))
        tree = np.empty((count, 2 * size), np.int64)
        tree[:, size:] = self._rank(ids[:, :-1], ids[:, 1:])
        level = size
        while level > 1:
            tree[:, level // 2 : level] = tree[:, level : 2 * level].reshape(count, -1, 2).min(2)
            level //= 2
        rows = np.arange(count)
        while len(rows := rows[tree[rows, 1] < _NONE]):
            least, node = tree[rows, 1], np.ones(len(rows), np.int64)
            for _ in range(size.bit_length() - 1):
                node = 2 * node + (tree[rows, 2 * node] > least)
            at = node - size
            gone = after[rows, at]
            follow, left = after[rows, gone], before[rows, at]
            ids[rows, at], ids[rows, gone] = least, -1
            after[rows, at] = follow
            before[rows, follow] = at
            joined = self._rank(least, ids[rows, follow])
            first = left < 0
            leaves = np.stack((at, gone, np.where(first, at, left)))
            ranks = np.stack((joined, np.full(len(rows), _NONE), np.where(first, joined, self._rank(ids[rows, left], least))))
            node = leaves + size
            tree[rows, node] = ranks
            for _ in range(size.bit_length() - 1):
                node >>= 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        return [row[row >= 0].tolist() for row in ids]

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merges one long piece."""
        n = len(piece)
        size, none = 1 << (n - 1).bit_length(), int(_NONE)
        ids, after, before = self.single[list(piece)].tolist() + [-1], [*range(1, n + 1), n], [*range(-1, n)]
        rank = self.pair_rank
        tree = [none] * (2 * size)
        for i in range(n - 1):
            tree[size + i] = rank.get((ids[i] << 20) | ids[i + 1], none)
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while (least := tree[1]) < none:
            node = 1
            while node < size:
                node *= 2
                if tree[node] > least:
                    node += 1
            at = node - size
            gone = after[at]
            follow, left = after[gone], before[at]
            ids[at], ids[gone] = least, -1
            after[at], before[follow] = follow, at
            changed = [(at, rank.get((least << 20) | ids[follow], none) if follow < n else none), (gone, none)]
            if left >= 0:
                changed.append((left, rank.get((ids[left] << 20) | least, none)))
            for leaf, value in changed:
                node = leaf + size
                tree[node] = value
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return [i for i in ids if i >= 0]

    def encode_pieces(self, pieces: Iterable[bytes]) -> dict[bytes, list[int]]:
        """The ids of each distinct piece; one that is itself a token is that token."""
        out, short = {}, {}
        for piece in set(pieces):
            if (rank := self.ranks.get(piece)) is not None:
                out[piece] = [rank]
            elif len(piece) > _SHORT:
                out[piece] = self._merge_long(piece)
            else:
                short.setdefault(max(2, 1 << (len(piece) - 1).bit_length()), []).append(piece)
        for size, group in short.items():
            step = _LEAVES // size
            for at in range(0, len(group), step):
                out.update(zip(group[at : at + step], self._merge_short(group[at : at + step], size)))
        return out

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        cut = [[p.encode() for p in self.pieces(w)] for w in words]
        ids = self.encode_pieces(p for pieces in cut for p in pieces)
        packed = {piece: np.array(x, "<u4").tobytes() for piece, x in ids.items()}
        return [b"".join([packed[p] for p in pieces]) for pieces in cut]

    def decode(self, ids: bytes) -> bytes:
        tokens = self.tokens
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


def encode_documents(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encodes each document's whole text: doc_id, ids (little-endian unsigned 32-bit integers, binary).

    Null text counts as empty, which has no ids. Repeated rows each keep their row.
    """
    return _encoded(documents, ranks, "ids binary", lambda coder, ids: (ids,))


def decode_documents(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Turns ids (binary) back into text: doc_id, text. Null ids give null; broken UTF-8 is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(BytePairs(ranks))

    def run(doc_ids: list, ids: list) -> list:
        coder = shared.value
        return [doc_ids, [None if x is None else coder.decode(x).decode("utf-8", "replace") for x in ids]]

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_columns(documents.select("doc_id", "ids"), run, f"doc_id {kind}, text string")


def digest_documents(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encodes each text and decodes it again, and keeps n_tokens and the SHA-256 of ids and decoded bytes."""

    def digest(coder: BytePairs, ids: bytes) -> tuple:
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()

    return _encoded(documents, ranks, "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def _encoded(documents: DataFrame, ranks: dict[bytes, int], schema: str, keep) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(BytePairs(ranks))

    def run(ids: list, texts: list) -> list:
        coder = shared.value
        rows = [keep(coder, x) for x in coder.encode(texts)]
        return [ids, *map(list, zip(*rows))]

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_columns(documents.select("doc_id", "text"), run, f"doc_id {kind}, {schema}")
