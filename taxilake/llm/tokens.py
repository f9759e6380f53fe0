"""Token ids of many texts, encoding each distinct piece of text once.

Texts repeat most of their words, while a tokenizer works through each one again.
Texts are therefore cut where no token can span (between a word and the blank
before the next, or between letters and marks), equal pieces are found with one
Arrow dictionary, and only new pieces go to the tokenizer.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from taxilake.llm.texts import LOWER, text_slices

#: Pieces that a task remembers; beyond this it starts afresh.
REMEMBERED = 400_000

_LETTER, _DIGIT, _MARK, _BLANK, _BREAK, _OTHER = range(6)


def _kinds() -> np.ndarray:
    table = np.full(256, _OTHER, np.uint8)
    table[33:127] = _MARK
    table[65:91] = table[97:123] = _LETTER
    table[48:58] = _DIGIT
    table[32] = _BLANK
    table[9:14] = _BREAK
    return table


_KIND_OF = _kinds()


def piece_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Offsets of pieces that byte-pair tokenizers encode alike alone and in their text.

    These tokenizers first split text into runs of letters, digits or marks, with
    one blank before; an apostrophe may take letters with it. Cuts are made only
    where such a split is certain, so bytes beyond ASCII mostly stay together.
    """
    kind = _KIND_OF[data]
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        a, b = kind[:-1], kind[1:]
        before = np.concatenate([[_OTHER], a[:-1]])
        # Marks and letters, also those whose first byte stands for U+00C0 to U+024F: no kind of space.
        solid = (kind <= _MARK) | ((data >= 0xC3) & (data <= 0xC9))
        cut[1:-1] = (a <= _MARK) & (a != b) & (b <= _MARK) & (data[:-1] != 39)
        cut[1:-1] |= (a <= _MARK) & ((b == _BLANK) | (b == _BREAK))
        cut[1:-1] |= (a == _BREAK) & (b <= _MARK) & (before <= _MARK)
        cut[1:-2] |= (a[:-1] == _OTHER) & (b[:-1] == _BLANK) & solid[2:]
    cut[offsets] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes texts with one of the tokenizers library's byte-pair files, given as its JSON text.

    As with the library's defaults, the name of an added token within a text is
    that one token. The few texts that hold such names are encoded whole.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.model = self.tokenizer.model
        self.folds_case = self.tokenizer.normalizer is not None
        names = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = [(name.lower() if self.folds_case else name).encode() for name in names]
        # The names by which such models know the bytes of a blank and of accented letters.
        names = ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_names = {c: names.pre_tokenize_str(chr(c))[0][0] for c in (32, *range(0x80, 0x250))}
        self.known: dict[str, bytes] = {}

    def _piece(self, piece: str) -> list[int]:
        """The ids of one piece. A single run of plain letters needs no splitting, so it goes straight to the model."""
        word = piece[1:] if piece[:1] == " " else piece
        if self.folds_case:
            piece = word = word.lower()
        if word.isalpha():
            if word.isascii():
                return [t.id for t in self.model.tokenize(piece if piece is word else "Ġ" + word)]
            if max(word) < "ɐ":
                return [t.id for t in self.model.tokenize(piece.translate(self.byte_names))]
        return []

    def _with_added(self, raw: np.ndarray, data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids and their offsets, with texts that may hold names of added tokens encoded whole."""
        held, found = data.tobytes(), set()
        for name in self.added:
            at = held.find(name)
            while at >= 0:
                text = int(np.searchsorted(offsets, at, "right")) - 1
                found.add(text)
                at = held.find(name, int(offsets[text + 1]))
        if not found:
            return ids, ends
        parts, sizes, done = [], np.diff(ends), 0
        for text in sorted(found):
            whole = self.tokenizer.encode(raw[offsets[text] : offsets[text + 1]].tobytes().decode(), add_special_tokens=False).ids
            parts += [ids[done : ends[text]], np.array(whole, np.uint32)]
            sizes[text], done = len(whole), ends[text + 1]
        return np.concatenate([*parts, ids[done:]]), np.concatenate([[0], np.cumsum(sizes)])

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, token ids, offsets of each text's ids) for runs of rows; NULL counts as empty."""
        for row, raw, offsets in text_slices(column, 4 << 20):
            data = LOWER[raw] if self.folds_case else raw
            cuts = piece_cuts(data, offsets)
            pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
            pieces = pieces.dictionary_encode()
            if len(self.known) > REMEMBERED:
                self.known.clear()
            distinct, known = pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), self.known
            for piece in distinct:
                if piece not in known:
                    known[piece] = array("I", self._piece(piece) or self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
            found = [known[piece] for piece in distinct]
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
            flat = np.frombuffer(b"".join(found), np.uint32)
            which = pieces.indices.to_numpy()
            counts = sizes[which]
            ends = np.concatenate([[0], np.cumsum(counts)])
            ids = flat[np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], counts) + np.arange(ends[-1])]
            yield row, *self._with_added(raw, data, offsets, ids, ends[np.searchsorted(cuts, offsets)])


def tokenizer_spec(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's text (1 to 2 MB), sent to the executors once."""
    return spark.sparkContext.broadcast(Path(path).read_text())
