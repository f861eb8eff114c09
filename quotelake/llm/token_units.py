"""Token ids of whole texts, with each distinct piece of text encoded once.

For a tokenizer that drops white space and never joins letters with digits or
punctuation, a text's ids are those of its pieces in a row. Texts are cut into
such pieces with array steps on their bytes; only pieces not seen before by the
task's process go to the encoder.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from quotelake.llm.byte_spans import BYTE_VALUES, mixed, text_blocks

#: The splitting rule whose pieces are independent of what stands around them.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Pieces remembered by one process, and bytes of their text; beyond either the memory starts anew. Texts never
#: run out of new words, and several processes share an executor.
REMEMBERED = 1_000_000
REMEMBERED_BYTES = 16 << 20
#: A fixed random odd value for each place in a piece, so that pieces of the same letters get unrelated hashes.
PLACE_VALUES = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

#: Letters below this one (Latin with its common accents) have one composed form.
COMPOSED_LETTERS_END = "\u0180"

# Byte classes: a cut lies between two different ones, except next to OPEN, whose
# meaning depends on its neighbours (apostrophes of contractions, non-ASCII bytes).
SPACE, LETTER, DIGIT, SIGN, OPEN = range(5)
CLASSES = np.full(256, SIGN, np.uint8)
CLASSES[[9, 10, 11, 12, 13, 32]] = SPACE
CLASSES[[*range(65, 91), *range(97, 123)]] = LETTER
CLASSES[48:58] = DIGIT
CLASSES[39] = CLASSES[128:] = OPEN


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def cuts_into_pieces(tokenizer_json: str) -> bool:
    """Whether the tokenizer's pieces are independent, as :func:`pieces` needs it."""
    spec = json.loads(tokenizer_json)
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    kinds = [n.get("type") for n in (spec.get("normalizer") or {}).get("normalizers", [])]
    return (steps[0].get("pattern") == {"Regex": WORD_PATTERN} and steps[0].get("behavior") == "Removed"
            and steps[0].get("invert") is True and kinds == ["NFC", "Replace", "Lowercase"]
            and not any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]))


def special_strings(tokenizer_json: str) -> list[str]:
    return [token["content"] for token in json.loads(tokenizer_json)["added_tokens"]]


def pieces(data: np.ndarray, offsets: np.ndarray, specials: list[str]):
    """Cut a block of texts: lower-cased bytes, piece starts and ends, and each text's first piece.

    Upper-case ASCII is lowered here so that more pieces are equal, but not before
    a non-ASCII byte: it may be a combining mark, and composing comes first.
    """
    kinds = CLASSES[data]
    begins = kinds != SPACE
    same = (kinds[1:] == kinds[:-1]) | (kinds[1:] == OPEN) | (kinds[:-1] == OPEN)
    begins[1:] &= ~(same & (kinds[:-1] != SPACE))
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = kinds[edges] != SPACE
    upper = (data >= 65) & (data <= 90)
    upper[:-1] &= data[1:] < 128
    found = []
    if specials:
        raw = data.tobytes()
        for special in (s.encode() for s in specials):
            at = raw.find(special)
            while at >= 0:
                row = np.searchsorted(offsets, at, "right")
                if at + len(special) <= offsets[row]:  # not across two texts
                    found.append((at, at + len(special)))
                at = raw.find(special, at + len(special))
    for start, end in found:
        begins[start + 1:end] = False
        begins[start] = True
        upper[start:end] = False
        if end < len(data):
            begins[end] |= kinds[end] != SPACE
    starts = np.flatnonzero(begins)
    finishes = kinds != SPACE
    finishes[:-1] &= begins[1:] | (kinds[1:] == SPACE)
    inner = edges[edges > 0]
    finishes[inner - 1] = kinds[inner - 1] != SPACE
    return data + upper.astype(np.uint8) * np.uint8(32), starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets)


def joined_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start+1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class Column:
    """An array that grows at its end, with room to spare so that it is seldom copied."""

    def __init__(self, kind: type):
        self.room, self.size = np.zeros(1024, kind), 0

    @property
    def values(self) -> np.ndarray:
        return self.room[:self.size]

    def extend(self, values: np.ndarray) -> None:
        end = self.size + len(values)
        if end > len(self.room):
            room = np.empty(end + end // 4, self.room.dtype)
            room[:self.size] = self.values
            self.room = room
        self.room[self.size:end] = values
        self.size = end


class PieceMemory:
    """Numbers pieces in the order in which they come, and finds many at once.

    A hash table over plain arrays: it takes a fraction of the memory of a dict of bytes objects. A hash only says
    where to look; a piece is known if all its bytes are equal.
    """

    def __init__(self):
        self.slots = np.full(1 << 12, -1, np.int32)
        self.hashes, self.letters, self.ends = Column(np.uint64), Column(np.uint8), Column(np.int64)

    @staticmethod
    def hashed(letters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One hash for each piece; none is empty."""
        places = np.arange(len(letters)) - np.repeat(offsets[:-1], np.diff(offsets))
        return mixed(np.add.reduceat(BYTE_VALUES[letters] * PLACE_VALUES[places & 255], offsets[:-1]))

    def find(self, hashes: np.ndarray, letters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The number of each piece, or -1."""
        found, left = np.full(len(hashes), -1), np.arange(len(hashes))
        at = self.first_slot(hashes)
        while len(left):
            number = self.slots[at]
            used = number >= 0
            left, at, number = left[used], at[used], number[used]
            same = self.hashes.values[number] == hashes[left]
            found[left[same]] = number[same]
            left, at = left[~same], (at[~same] + 1) & (len(self.slots) - 1)
        known = np.flatnonzero(found >= 0)
        ends, sizes = self.ends.values[found[known]], np.diff(offsets)[known]
        begins = np.where(found[known] > 0, self.ends.values[found[known] - 1], 0)
        differ = ends - begins != sizes
        found[known[differ]] = -1
        known, begins, sizes = known[~differ], begins[~differ], sizes[~differ]
        wrong = self.letters.values[joined_ranges(begins, sizes)] != letters[joined_ranges(offsets[known], sizes)]
        if wrong.any():
            found[known[np.searchsorted(np.cumsum(sizes), np.flatnonzero(wrong), "right")]] = -1
        return found

    def add(self, hashes: np.ndarray, letters: np.ndarray, sizes: np.ndarray) -> None:
        """Enter new pieces, whose letters lie in a row."""
        first = self.hashes.size
        self.hashes.extend(hashes)
        self.ends.extend(self.letters.size + np.cumsum(sizes))
        self.letters.extend(letters)
        if 2 * self.hashes.size > len(self.slots):
            self.slots, first = np.full(1 << (4 * self.hashes.size - 1).bit_length(), -1, np.int32), 0
        number = np.arange(first, self.hashes.size, dtype=np.int32)
        at = self.first_slot(self.hashes.values[first:])
        while len(number):
            free = self.slots[at] < 0
            self.slots[at[free]] = number[free]
            left = self.slots[at] != number
            number, at = number[left], (at[left] + 1) & (len(self.slots) - 1)

    def first_slot(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(len(self.slots) - 1)).astype(np.int64)


class PieceEncoder:
    """Encodes blocks of texts; ``encode`` gets new pieces as strings and returns their ids and id counts."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], specials: list[str]):
        self.encode, self.specials = encode, specials
        self.forget()

    def forget(self) -> None:
        self.known = PieceMemory()
        self.count, self.start, self.id = Column(np.int32), Column(np.int64), Column(np.uint32)

    @property
    def counts(self) -> np.ndarray:
        return self.count.values

    def look_up(self, data, starts, ends) -> np.ndarray:
        """The memory's number for each piece; new pieces are encoded and remembered first."""
        sizes = ends - starts
        if not len(sizes):
            return np.zeros(0, np.int64)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        letters = np.ascontiguousarray(data[joined_ranges(starts, sizes)])
        found = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
        if self.known.hashes.size > REMEMBERED or self.known.letters.size > REMEMBERED_BYTES:
            self.forget()
        distinct = found.dictionary
        _, offsets, letters = distinct.buffers()
        offsets = np.frombuffer(offsets, np.int64)[:len(distinct) + 1]
        letters = np.frombuffer(letters, np.uint8)[:offsets[-1]]
        hashes = self.known.hashed(letters, offsets)
        rows = self.known.find(hashes, letters, offsets)
        new = np.flatnonzero(rows < 0)
        if len(new):
            rows[new] = np.arange(self.count.size, self.count.size + len(new))
            ids, counts = self.encode([piece.decode("utf-8", "replace") for piece in distinct.take(pa.array(new)).to_pylist()])
            sizes = np.diff(offsets)[new]
            self.known.add(hashes[new], letters[joined_ranges(offsets[new], sizes)], sizes)
            self.start.extend(self.id.size + np.cumsum(counts) - counts)
            self.count.extend(counts)
            self.id.extend(ids)
        return rows[found.indices.to_numpy()]

    def counts_of(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        found = [np.zeros(0, np.int64)]
        for _, _, data, offsets in text_blocks(texts):
            data, starts, ends, first = pieces(data, offsets, self.specials)
            rows = self.look_up(data, starts, ends)
            total = np.concatenate([[0], np.cumsum(self.counts[rows])])
            found.append(np.diff(total[first]))
        return np.concatenate(found)

    def ids_of(self, texts: pa.Array):
        """For each block of texts: the ids of all its texts in a row, and where each text's ids begin and the last's end."""
        for _, _, data, offsets in text_blocks(texts):
            data, starts, ends, first = pieces(data, offsets, self.specials)
            rows = self.look_up(data, starts, ends)
            total = np.concatenate([[0], np.cumsum(self.counts[rows])])
            yield self.id.values[joined_ranges(self.start.values[rows], self.counts[rows])], total[first]


class TextEncoder:
    """The same interface for tokenizers whose texts can't be cut: whole texts go to the library."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode

    def ids_of(self, texts: pa.Array):
        for first, last, _, _ in text_blocks(texts):
            ids, counts = self.encode([text or "" for text in texts[first:last].to_pylist()])
            yield ids, np.concatenate([[0], np.cumsum(counts)])

    def counts_of(self, texts: pa.Array) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.int64), *(np.diff(ends) for _, ends in self.ids_of(texts))])


def flat_ids(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return np.fromiter((i for ids in encoded for i in ids), np.uint32, int(counts.sum())), counts


def library_encoder(kind: str, model: bytes) -> PieceEncoder | TextEncoder:
    """Encoder for the contents of a tokenizer file: ``json`` (tokenizers) or ``model`` (sentencepiece).

    No begin, end or other added special token; special strings inside texts are
    handled as the library does by default; nothing is truncated or padded.
    """
    if kind == "model":
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        return TextEncoder(lambda texts: flat_ids(processor.encode(texts, num_threads=1)))
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    if not cuts_into_pieces(model.decode()):
        return TextEncoder(lambda texts: flat_ids(encode(texts)))
    letters = dict(enumerate(byte_letters()))
    merge = tokenizer.model.tokenize

    def encode_pieces(found: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A piece of common letters is one word, which only needs the library's merges; others need all its steps."""
        ids: list = [None] * len(found)
        for at, piece in enumerate(found):
            if piece.isalpha() and max(piece) < COMPOSED_LETTERS_END and (word := piece.lower()).isalpha():
                ids[at] = [t.id for t in merge(word if word.isascii() else word.encode().decode("latin-1").translate(letters))]
        rest = [at for at, known in enumerate(ids) if known is None]
        for at, known in zip(rest, encode([found[at] for at in rest]), strict=True):
            ids[at] = known
        return flat_ids(ids)

    return PieceEncoder(encode_pieces, special_strings(model.decode()))


_encoders: dict = {}


def kept_encoder(build: Callable, *arguments):
    """One encoder for each process, so that tasks run in the same worker share what it remembers."""
    key = (build.__name__, *(hash(a) for a in arguments))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = build(*arguments)
    return _encoders[key]
