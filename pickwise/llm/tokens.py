"""Token ids of whole texts with a tokenizer file, one distinct piece at a time.

The tokenizer files used here never merge across the start of a run of white
space, nor from a letter to the punctuation after it, so a text's ids are those
of the pieces between these places in a row.  A worker cuts many texts at once,
encodes each distinct piece once and then looks it up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

CACHED_PIECES = 1_000_000  # of about 200 bytes each
_BATCH_CHARS = 4_000_000
_PIECES_AT_ONCE = 10_000  # bounds what the tokenizer holds besides the ids
_encoders: dict[str, TextEncoder] = {}


def _bytes_among(chars: str) -> np.ndarray:
    """For each byte, whether it is one of the ASCII characters ``chars``."""
    return np.isin(np.arange(256), list(chars.encode()))


def _last_bytes(chars: str) -> list[int]:
    return [int.from_bytes(x.encode()) for x in chars]


# Unicode's White_Space characters, as the tokenizers' own patterns see them.
_WHITE = "\t\n\v\f\r "
_OTHER_WHITE = "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
_IS_WHITE = _bytes_among(_WHITE)
_IS_LETTER = _bytes_among("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
_IS_MARK = _bytes_among("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
# Two bytes each: the letters of western European languages besides ASCII, if they are one letter in lower case too.
_ACCENTED = _last_bytes("".join(x for x in map(chr, range(0xC0, 0x180)) if x.lower().isalpha()))


def _cut(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The pieces of all texts in a row, and where each text's pieces start there and the last ones end."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1)
    chars = np.frombuffer(data, np.uint8, bounds[-1])
    white = _IS_WHITE[chars]
    cuts = white.copy()
    cuts[1:] &= ~white[:-1]
    before = chars[:-1]
    marks = np.flatnonzero(_IS_MARK[chars[1:]] & (_IS_LETTER[before] | (before >= 0x80))) + 1
    accented = chars[marks - 1] >= 0x80
    pairs = chars[marks - 2].astype(np.int64) << 8 | chars[marks - 1]
    cuts[marks[~accented | np.isin(pairs, _ACCENTED)]] = True
    # a run may begin with white space that isn't ASCII
    late = np.flatnonzero(cuts[1:] & white[1:] & (before >= 0x80)) + 1
    last = [chars[late - n].astype(np.int64) << 8 * (n - 1) for n in (1, 2, 3)]
    other = _last_bytes(_OTHER_WHITE)
    cuts[late[np.isin(last[0] | last[1], other) | np.isin(sum(last), other)]] = False
    cuts[bounds[bounds < len(chars)]] = True
    starts = np.append(np.flatnonzero(cuts), len(chars))
    pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), data)
    return pieces, np.searchsorted(starts, bounds)


def _lower(text: str) -> str:
    """``text`` in lower case, if that is the same before and after the tokenizer's own steps.

    A capital sigma's lower case depends on its place, and a dotted capital I becomes two characters.
    """
    return text if "\u03a3" in text or "\u0130" in text else text.lower()


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with the tokenizer in ``path``."""

    def __init__(self, path: str, cached_pieces: int = CACHED_PIECES):
        from tokenizers import Tokenizer

        self._cached_pieces = cached_pieces
        self._tokenizer = Tokenizer.from_file(path)
        # pieces met before the last change of generations; those met again come over, so that frequent ones stay
        self._ids, self._older = {}, {}
        # a text that names one of these is encoded as a whole
        self._special = [x.content for x in self._tokenizer.get_added_tokens_decoder().values()]
        # without regard to case and white space there are fewer different pieces
        same = {tuple(self._tokenizer.encode(x, add_special_tokens=False).ids) for x in ("a", " A")}
        self._plain = len(same) == 1
        self.vocabulary = self._tokenizer.get_vocab_size()

    @classmethod
    def load(cls, path: str, cached_pieces: int = CACHED_PIECES) -> TextEncoder:
        """The encoder of ``path``, read once in each worker process."""
        if path not in _encoders:
            _encoders[path] = cls(path, cached_pieces)
        return _encoders[path]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text (none for null), four bytes each."""
        out, waiting, chars = [], [], 0
        for text in texts:
            waiting.append(text or "")
            chars += len(waiting[-1])
            if chars > _BATCH_CHARS:
                out += self._encoded(waiting)
                waiting, chars = [], 0
        return out + self._encoded(waiting)

    def _encoded(self, texts: list[str]) -> list[bytes]:
        whole = {}
        for k, text in enumerate(texts):
            if any(x in text for x in self._special):
                whole[k] = np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        texts = ["" if k in whole else _lower(x) if self._plain else x for k, x in enumerate(texts)]
        if not any(texts):
            return [whole.get(k, b"") for k in range(len(texts))]
        pieces, firsts = _cut(pa.array(texts, pa.large_string()))
        pieces = pieces.dictionary_encode()
        ids = pa.array(self._ids_of(pieces.dictionary.to_pylist()), pa.large_binary()).take(pieces.indices)
        _, offsets, data = ids.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(ids) + 1)[firsts].tolist()
        data = memoryview(data)
        return [whole.get(k) or bytes(data[bounds[k] : bounds[k + 1]]) for k in range(len(texts))]

    def _ids_of(self, pieces: list[str]) -> list[bytes]:
        """The ids of each of these different pieces."""
        if self._plain:
            pieces = [x.lstrip(_WHITE) for x in pieces]
        known, older = self._ids, self._older
        unknown = []
        for piece in {*pieces}.difference(known):
            if piece in older:
                known[piece] = older[piece]
            else:
                unknown.append(piece)
        for at in range(0, len(unknown), _PIECES_AT_ONCE):
            new = unknown[at : at + _PIECES_AT_ONCE]
            encoding = self._tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(encoding.ids, "<u4").tobytes()
            ends = 4 * np.searchsorted(np.array(encoding.word_ids, np.int64), np.arange(len(new)), "right")
            start = 0
            for piece, end in zip(new, ends.tolist()):
                known[piece] = ids[start:end]
                start = end
        found = [known[x] for x in pieces]
        if len(known) > self._cached_pieces // 2:
            self._ids, self._older = {}, known
        return found
