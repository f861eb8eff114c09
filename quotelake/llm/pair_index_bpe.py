"""Byte-pair encoding with an index from each symbol pair to all its positions.

The new words of a block of texts lie side by side in one symbol array. Merge ranks that
occur are taken in ascending order, and a merge is applied to all positions of its
pair at once; only the pairs beside a merge are looked up again.
"""

from __future__ import annotations

import heapq
import json
import unicodedata

import numpy as np
import regex

from quotelake.llm.token_units import (
    WORD_PATTERN,
    PieceEncoder,
    byte_letters,
    cuts_into_pieces,
    joined_ranges,
    special_strings,
)


class PairIndexBpe:
    """The merges of a tokenizer file, applied to many words at once."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        if not cuts_into_pieces(tokenizer_json):
            raise ValueError("this encoder needs a word tokenizer that drops white space")
        self.vocabulary = spec["model"]["vocab"]
        self.specials = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.pattern = regex.compile(WORD_PATTERN)
        suffix = spec["model"]["end_of_word_suffix"]
        self.inner = np.array([self.vocabulary[c] for c in byte_letters()])
        self.final = np.array([self.vocabulary[c + suffix] for c in byte_letters()])
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        pairs = np.array([self.vocabulary[a] << 32 | self.vocabulary[b] for a, b in merges])
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([self.vocabulary[a + b] for a, b in merges])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each symbol pair, or -1."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], -1)

    def words(self, piece: str) -> list[bytes]:
        """The words of a piece as the tokenizer splits it, in UTF-8.

        Characters are lowered one by one: a capital sigma that ends a word becomes
        the plain small sigma.
        """
        piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        return [word.encode() for word in self.pattern.findall(piece)]

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many each has."""
        words: dict[bytes, int] = {}
        uses, counts = [], []
        for piece in pieces:
            if piece.isascii() and piece.isalpha():
                found = [piece.lower().encode()]
            else:  # a special token is entered under a name that no word has
                found = [b" " + piece.encode()] if piece in self.specials else self.words(piece)
            uses += [words.setdefault(word, len(words)) for word in found]
            counts.append(len(found))
        special = {at: self.specials[word[1:].decode()] for word, at in words.items() if word[:1] == b" "}
        ids, sizes = self.merge([b"!" if at in special else word for word, at in words.items()])
        begins = np.cumsum(sizes) - sizes
        for at, token in special.items():
            ids[begins[at]] = token
        used, counts = np.array(uses, np.int64), np.array(counts, np.int64)
        total = np.concatenate([[0], np.cumsum(sizes[used])])
        ends = np.cumsum(counts)
        return ids[joined_ranges(begins[used], sizes[used])], total[ends] - total[ends - counts]

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to distinct words: their ids in a row, and how many each has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        if not len(data):
            return np.zeros(0, np.uint32), sizes
        last = np.zeros(len(data), bool)
        last[np.cumsum(sizes)[sizes > 0] - 1] = True
        symbol = np.where(last, self.final[data], self.inner[data])
        word = np.repeat(np.arange(len(words)), sizes)
        # Neighbours within a word; the extra slot at the end stands for none.
        none = len(data)
        after = np.append(np.where(last, none, np.arange(1, none + 1)), none)
        before = np.full(none + 1, none)
        before[after[:-1]] = np.arange(none)
        before[none] = none
        symbol, alive = np.append(symbol, -1), np.ones(none, bool)
        positions: dict[int, list[np.ndarray]] = {}
        active: list[int] = []
        redo: set[int] = set()

        def index(left: np.ndarray) -> np.ndarray:
            """Enter the pairs that begin at these positions; returns their ranks."""
            ranks = self.rank(symbol[left], symbol[after[left]])
            if len(left) == 1:
                groups = [(int(ranks[0]), left)]
            else:
                order = np.argsort(ranks, kind="stable")
                ordered = ranks[order]
                cuts = np.flatnonzero(np.diff(ordered)) + 1
                groups = zip(ordered[np.append(0, cuts)].tolist(), np.split(left[order], cuts), strict=True)
            for rank, where in groups:
                if rank >= 0:
                    if rank not in positions:
                        positions[rank] = []
                        heapq.heappush(active, rank)
                    positions[rank].append(where)
            return ranks

        index(np.flatnonzero(~last)) if not last.all() else None
        while active:
            rank = heapq.heappop(active)
            where = positions.pop(rank)
            where = np.sort(np.concatenate(where))
            where = where[alive[where] & np.append(True, where[1:] != where[:-1])]
            where = where[self.rank(symbol[where], symbol[after[where]]) == rank]
            where = where[self.apart(where, after)]
            if not len(where):
                continue
            gone = after[where]
            symbol[where] = self.merged[rank]
            alive[gone] = False
            after[where] = after[gone]
            before[after[where]] = where
            before[none] = none
            left = before[where]
            touched = np.sort(np.concatenate([left[left < none], where[after[where] < none]]))
            touched = touched[np.append(True, touched[1:] != touched[:-1])[:len(touched)]]
            if len(touched):
                ranks = index(touched)
                if ((ranks >= 0) & (ranks <= rank)).any():  # such words are merged step by step instead
                    redo.update(word[touched[(ranks >= 0) & (ranks <= rank)]].tolist())
        ids, owner = symbol[:-1][alive].astype(np.uint32), word[alive]
        counts = np.bincount(owner, minlength=len(words))
        if redo:
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for at in redo:
                parts[at] = np.array(self.merge_one(words[at]), np.uint32)
            ids, counts = np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))
        return ids, counts

    @staticmethod
    def apart(where: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Of overlapping pairs (a run of one symbol), every second from the left."""
        follows = np.zeros(len(where), bool)
        follows[1:] = after[where[:-1]] == where[1:]
        if not follows.any():
            return ~follows
        heads = np.maximum.accumulate(np.where(follows, 0, np.arange(len(where))))
        return (np.arange(len(where)) - heads) % 2 == 0

    def merge_one(self, word: bytes) -> list[int]:
        """One word by the definition: always the leftmost pair of the lowest rank."""
        symbols = [*self.inner[list(word[:-1])].tolist(), int(self.final[word[-1]])] if word else []
        while len(symbols) > 1:
            ranks = self.rank(np.array(symbols[:-1]), np.array(symbols[1:]))
            if ranks.max() < 0:
                break
            at = int(np.argmin(np.where(ranks < 0, len(self.merged), ranks)))
            symbols[at:at + 2] = [int(self.merged[ranks[at]])]
        return symbols


def pair_index_encoder(tokenizer_json: str) -> PieceEncoder:
    return PieceEncoder(PairIndexBpe(tokenizer_json).encode, special_strings(tokenizer_json))
