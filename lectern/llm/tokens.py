"""Token ids of whole texts with a public tokenizer file, each distinct word encoded once.

Byte-level tokenizers cut texts at blanks and around letters before they merge anything, so the
ids of a text are the ids of its pieces put together. Many texts are cut at once, and their
distinct pieces are numbered; new pieces of letters go straight to the tokenizer's merges, in
one call, past the splitting they don't need.
"""

from __future__ import annotations

import os
from functools import cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

# Byte-level vocabularies spell each byte as one character: printable Latin-1 as itself, the
# others as the characters from U+0100 on, in order.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
SPELLING = {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - PRINTABLE))}
BATCH_CHARS = 1 << 22
# What a character is to the cutting: a letter, white space, an ASCII mark or digit, or none of these.
OTHER, LETTER, SPACE, MARK = range(4)


@cache
def _kinds() -> np.ndarray:
    """The kind of every character below U+FFFF; that place stands for all above."""
    # A letter counts as one if it is still one when normalized: İ and some others end in an accent of its own.
    plain = [normalize("NFC", chr(i)).lower() for i in range(1 << 16)]
    kinds = np.array([LETTER if c.isalpha() else SPACE if c.isspace() else OTHER for c in plain], np.uint8)
    kinds[0x1C:0x20] = OTHER  # white space to Python, not to tokenizers
    kinds[:128][kinds[:128] == OTHER] = MARK
    kinds[-1] = OTHER
    return kinds


def _cuts(chars: np.ndarray) -> np.ndarray:
    """Whether a text can be cut before each character without changing its tokens."""
    kinds = _kinds().take(chars, mode="clip")
    before, after = kinds[:-1], kinds[1:]
    cuts = np.ones(len(chars), dtype=bool)
    inner = (before == LETTER) & (after == MARK)
    inner |= (before == MARK) & (after == LETTER) & (chars[:-1] != ord("'"))  # 's and the like are one token
    # A blank belongs to what follows it; a line break between two words stands alone.
    inner |= (before != SPACE) & (after == SPACE)
    inner[1:] |= (before[:-1] != SPACE) & (after[1:] != SPACE) & (chars[1:-1] == ord("\n"))
    cuts[1:] = inner
    return cuts


class _Known(dict):
    """Packed ids by piece. Those that come up again move from the previous generation to the current one."""

    def __init__(self) -> None:
        super().__init__()
        self.older: dict[str, bytes] = {}

    def start_generation(self) -> None:
        """Forget the pieces that did not come up since the last call."""
        self.older = dict(self)
        self.clear()

    def __missing__(self, piece: str) -> bytes | None:
        if piece in self.older:
            ids = self[piece] = self.older.pop(piece)
            return ids
        return None


class WordEncoder:
    """Encodes as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    Works for byte-level vocabularies, where a word carries the blank before it, and for
    those that mark the end of a word. A text that may name special tokens is encoded whole.
    Up to ``max_words`` words that recur are kept, some 0.3 KB each, so a long corpus of ever new
    words doesn't fill its worker's memory.
    """

    def __init__(self, path: str, max_words: int = 350_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_marked = any(token.endswith("</w>") for token in vocabulary)
        size = max(vocabulary.values()) + 1
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        # The merges alone, for words that are spelled already and parted by a zero byte's spelling.
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = CharDelimiterSplit(SPELLING[0])
        self.spelled_lengths = np.zeros(size, dtype=np.int64)
        for token, i in vocabulary.items():
            self.spelled_lengths[i] = len(token.removesuffix("</w>") if self.ends_marked else token)
        self.known, self.max_words = _Known(), max_words

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed little-endian integers of ``dtype``."""
        out, batch, size = [], [], 0
        for text in texts:
            batch.append(text)
            size += len(text)
            if size >= BATCH_CHARS:
                out += self._encode_batch(batch)
                batch, size = [], 0
        return out + self._encode_batch(batch)

    def _encode_batch(self, texts: list[str]) -> list[bytes]:
        whole = {i: self._whole([text])[0] for i, text in enumerate(texts) if "<|" in text or "\0" in text}
        cut = ["" if i in whole else text for i, text in enumerate(texts)]
        joined = "".join(cut)
        if not joined:
            return [whole.get(i, b"") for i in range(len(texts))]
        data = joined.encode()
        starts = np.cumsum([0, *map(len, cut)])  # of the texts, in characters
        cuts = _cuts(np.frombuffer(joined.encode("utf-32-le"), "<u4"))
        cuts[starts[:-1][starts[:-1] < len(joined)]] = True
        at = np.flatnonzero(cuts)
        places = at if len(data) == len(joined) else np.flatnonzero(np.frombuffer(data, np.int8) >= -64)[at]
        offsets = np.append(places, len(data)).astype(np.int64)
        pieces = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
        which = pieces.indices.to_numpy()
        packed = self._pieces(pieces.dictionary.to_pylist(), np.bincount(which))

        table = np.frombuffer(b"".join(packed), self.dtype)
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // self.dtype.itemsize
        own = lengths[which]
        ends = np.concatenate([[0], np.cumsum(own)])
        ids = table[np.repeat((np.cumsum(lengths) - lengths)[which] - ends[:-1], own) + np.arange(ends[-1])].tobytes()
        bounds = (ends[np.searchsorted(at, starts)] * self.dtype.itemsize).tolist()
        return [whole[i] if i in whole else ids[a:b] for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]

    def _pieces(self, pieces: list[str], counts: np.ndarray) -> list[bytes]:
        """The ids of distinct pieces; those that recur are kept for the next texts."""
        if self.ends_marked:
            pieces = [piece.removeprefix(" ") for piece in pieces]
        known = self.known
        if len(known) > self.max_words // 2:
            known.start_generation()
        packed = [known[piece] for piece in pieces]
        new = [i for i, ids in enumerate(packed) if ids is None]
        plain, spelled, others = [], [], []
        for i in new:
            (plain if pieces[i].removeprefix(" ").isalpha() else others).append(i)
        for ascii in (True, False):
            group = [i for i in plain if pieces[i].isascii() == ascii]
            if group:
                letters = "\0".join([pieces[i] for i in group])
                if self.tokenizer.normalizer:
                    letters = letters.lower() if ascii else self.tokenizer.normalizer.normalize_str(letters)
                    fit = [word.isalpha() for word in letters.split("\0")]
                    others += [i for i, ok in zip(group, fit) if not ok]
                for i, ids in zip(group, self._merge(letters)):
                    packed[i] = ids
        for i, ids in zip(others, self._whole([pieces[i] for i in others])):
            packed[i] = ids
        room = self.max_words // 2 - len(known)
        for i in [i for i in new if counts[i] > 1][:max(room, 0) + 1]:
            known[pieces[i]] = packed[i]
        return packed

    def _merge(self, letters: str) -> list[bytes]:
        """The ids of words of letters that zero bytes part."""
        if letters.isascii():
            spelled = letters.replace(" ", SPELLING[32]).replace("\0", SPELLING[0])
        else:
            spelled = letters.encode().decode("latin-1").translate(SPELLING)
        ids = np.array(self.merges.encode_batch_fast([spelled], add_special_tokens=False)[0].ids, dtype=self.dtype)
        word_ends = np.cumsum([len(word) for word in spelled.split(SPELLING[0])])
        ends = (np.searchsorted(np.cumsum(self.spelled_lengths[ids]), word_ends) + 1) * self.dtype.itemsize
        packed, ends = ids.tobytes(), ends.tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype=self.dtype).tobytes() for e in found]


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker and tokenizer file, kept between tasks."""
    return WordEncoder(path)
