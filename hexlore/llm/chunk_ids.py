"""Token ids of whole texts, segmenting each distinct chunk once.

The tokenizers used here never join characters across certain cuts: a token
holds white space only at its start. Texts can therefore be cut before a space
or line break that follows other characters, every distinct chunk segmented
once by the tokenizer library, and the ids joined back by position. The result
equals the library's ids of the whole text.

Chunks are cut, told apart by 64-bit hashes and joined back in NumPy, for many
texts at a time. A table of the chunks seen lives in each Python worker and is
emptied when it is full, so its memory does not grow with the data.
"""

from __future__ import annotations

import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hexlore.llm.rolling import hash_spans

MAX_CHUNKS = 1_390_000
SLICE_BYTES = 2_000_000
FIRST = np.uint64(0x5851F42D4C957F2D)

_BLANK = np.isin(np.arange(256), [ord(" "), ord("\n")])
# ASCII white space, controls that some libraries count as such, and Latin-1 bytes that never end a character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
_STOP = np.isin(np.arange(256), [ord(","), ord(".")])
_LETTER = np.isin(np.arange(256) & ~32, range(ord("A"), ord("Z") + 1)) & (np.arange(256) < 128)


def chunk_starts(text: np.ndarray) -> np.ndarray:
    """Where UTF-8 bytes may be cut: at a space or line break after a character that is no white space.

    No cut is made after characters whose first bytes they share with Unicode
    white space or the white-space marker of SentencePiece; that is only a
    longer chunk.
    """
    cuts = np.flatnonzero(_BLANK[text[1:]] & ~_MAY_BE_SPACE[text[:-1]]) + 1
    last, second, third = text[cuts - 1], text[cuts - 2], text[cuts - 3]
    doubtful = (last >= 0x80) & (((second == 0xC2) & np.isin(last, [0x85, 0xA0]))
                                 | ((third >= 0xE1) & (third <= 0xE3) & np.isin(second, [0x9A, 0x80, 0x81, 0x96])))
    return cuts[~doubtful]


def stop_starts(text: np.ndarray) -> np.ndarray:
    """Where a comma or full stop follows an ASCII letter."""
    return np.flatnonzero(_STOP[text[1:]] & _LETTER[text[:-1]]) + 1


class ChunkIds:
    """A worker's table of chunks. Subclasses say how the library segments one (``segment``)."""

    parts_stops = False  # whether tokens never join letters and a following comma or full stop

    def __init__(self, n_ids: int):
        self.code = "H" if n_ids <= 1 << 16 else "I"
        self.dtype = np.dtype("<u2" if n_ids <= 1 << 16 else "<u4")
        self.table: dict[int, bytes] = {}

    def segment(self, chunk: str, first: bool) -> list[int]:
        """Ids of a chunk; ``first`` if it starts a text."""
        raise NotImplementedError

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of every whole text in an Arrow array of strings; NULL counts as empty."""
        texts = texts.fill_null("")
        ends = np.cumsum(np.concatenate([[0], pc.binary_length(texts).to_numpy(zero_copy_only=False)]).astype(np.int64))
        low = 0
        while low < len(texts):
            high = max(low + 1, int(np.searchsorted(ends, ends[low] + SLICE_BYTES, side="right")) - 1)
            yield from self._encode(texts.slice(low, high - low), ends[low:high + 1] - ends[low])
            low = high

    def _encode(self, texts: pa.Array, bounds: np.ndarray) -> Iterator[np.ndarray]:
        if not bounds[-1]:
            yield from [np.empty(0, self.dtype)] * len(texts)
            return
        data = texts.buffers()[2]
        begin = int(np.frombuffer(texts.buffers()[1], np.int32)[texts.offset])
        text = np.frombuffer(data, np.uint8, int(bounds[-1]), begin)
        firsts = np.unique(bounds[:-1][np.diff(bounds) > 0])
        cuts = np.zeros(text.size + 1, bool)
        cuts[chunk_starts(text)] = True
        if self.parts_stops:
            cuts[stop_starts(text)] = True
        cuts[firsts] = cuts[-1] = True
        edges = np.flatnonzero(cuts)
        starts, ends = edges[:-1], edges[1:]
        hashes = hash_spans(text, starts, ends)
        hashes[np.searchsorted(starts, firsts)] ^= FIRST
        distinct, shown, inverse = np.unique(hashes, return_index=True, return_inverse=True)

        keys = distinct.tolist()
        if len(self.table) + len(keys) > MAX_CHUNKS:
            self.table.clear()
        found = list(map(self.table.get, keys))
        first_starts = set(firsts.tolist())
        raw = memoryview(text)
        for k in [k for k, ids in enumerate(found) if ids is None]:
            start = int(starts[shown[k]])
            ids = self.segment(str(raw[start:int(ends[shown[k]])], "utf-8"), start in first_starts)
            found[k] = self.table[keys[k]] = array(self.code, ids).tobytes()

        sizes = np.fromiter(map(len, found), np.int64, len(found)) // self.dtype.itemsize
        joined = np.frombuffer(b"".join(found), self.dtype)
        from_places = (np.cumsum(sizes) - sizes)[inverse]
        counts = sizes[inverse]
        to_ends = np.cumsum(counts)
        places = np.repeat(from_places - (to_ends - counts), counts)
        places += np.arange(places.size)
        ids = joined[places]
        id_bounds = np.concatenate([[0], to_ends])[np.searchsorted(starts, bounds)]
        for a, b in zip(id_bounds[:-1].tolist(), id_bounds[1:].tolist(), strict=True):
            yield ids[a:b]


def _byte_characters() -> dict[int, str]:
    """How byte-level models write bytes: visible Latin-1 characters stay, the others follow from U+0100 on."""
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    hidden = [byte for byte in range(256) if byte not in shown]
    return {byte: chr(256 + i) for i, byte in enumerate(hidden)}


BYTE_CHARACTERS = _byte_characters()


class ByteBpeIds(ChunkIds):
    """Byte-level BPE whose tokens may start with one space."""

    parts_stops = True

    def __init__(self, tokenizer):
        super().__init__(tokenizer.get_vocab_size())
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.marks = {mark: self.whole(mark) for mark in (",", ".", "\n")}

    def whole(self, chunk: str) -> list[int]:
        return self.tokenizer.encode(chunk, add_special_tokens=False).ids

    def segment(self, chunk: str, first: bool) -> list[int]:
        # Punctuation after a letter, and a line break before one, are always tokens of their own.
        after = self.marks[chunk[-1]] if chunk[-1] in ",." and chunk[-2:-1].isalpha() else []
        word = chunk[:-1] if after else chunk
        if word[0] == "\n" and word[1:].isalpha():
            return self.marks["\n"] + self.letters(word[1:]) + after
        if word[word[0] == " ":].isalpha():
            return self.letters(word) + after
        return self.whole(chunk)

    def letters(self, word: str) -> list[int]:
        """Ids of letters after at most one space, which are one piece for the model."""
        if word.isascii():
            written = "Ġ" + word[1:] if word[0] == " " else word
        else:
            written = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return [token.id for token in self.model.tokenize(written)]


class WordBpeIds(ByteBpeIds):
    """Lower-casing BPE with word ends, which drops white space."""

    def letters(self, word: str) -> list[int]:
        word = word.removeprefix(" ")
        lower = word.lower()
        if word.isascii() or lower.isalpha() and "Σ" not in word and unicodedata.is_normalized("NFC", word):
            return super().letters(lower)
        return self.whole(word)


class PieceIds(ChunkIds):
    """SentencePiece BPE whose pieces hold white-space markers only at their start.

    The library puts a marker before the text it is given, so a chunk is
    passed without its own first space. A line break is always a piece of its
    own; its chunk loses the marker that the library added.
    """

    def __init__(self, processor):
        super().__init__(processor.get_piece_size())
        self.processor, self.marker = processor, processor.piece_to_id("▁")

    def segment(self, chunk: str, first: bool) -> list[int]:
        if first:
            return self.processor.encode(chunk)
        if chunk[0] == "\n":
            return self.processor.encode(chunk)[1:]
        return self.processor.encode(chunk[1:]) or [self.marker]


def markers_only_lead(processor) -> bool:
    """Whether no piece of a SentencePiece model crosses into a following marker or a line break."""
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    return not any("▁" in piece.lstrip("▁") or "\n" in piece for piece in pieces)


def read_bytes(path: str) -> bytes:
    """Content of a small tokenizer file, to be sent along with the tasks that use it."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def bpe_ids(content: bytes) -> ByteBpeIds:
    """The worker's chunk table for a tokenizer file in JSON. The strings of special tokens give their ids, as in the library."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode("utf-8"))
    drops_space = not tokenizer.encode(" ", add_special_tokens=False).ids
    return (WordBpeIds if drops_space else ByteBpeIds)(tokenizer)


@lru_cache(maxsize=4)
def piece_ids(content: bytes) -> PieceIds:
    """The worker's chunk table for a SentencePiece model file."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    if not markers_only_lead(processor):
        raise ValueError("pieces of this model cross white-space markers, so its texts cannot be cut into words")
    return PieceIds(processor)
