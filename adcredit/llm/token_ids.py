"""Token ids of whole texts, as the tokenizers library gives them.

Tokenizers that never join characters across the start of white space give a text
the ids of its words one after another.  So each distinct word (with the white
space before it) is encoded once and then looked up, for many texts at a time in
Arrow columns.  Most new words are letters with signs behind them, which tokenizers
take apart before anything else.  Such letters and signs go straight to the
tokenizer's model, all new ones in a few calls.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Split

# ASCII by kind.  An apostrophe may belong to the letters around it, other signs end them.
_WHITE, _LETTERS, _SIGNS = (
    np.isin(np.arange(256), list(chars))
    for chars in (b" \t\n\v\f\r", ascii_letters.encode(), punctuation.replace("'", "").encode())
)
# Other white space as the last bytes of a number; no word is ended behind it.
_RARE_WHITE = [int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]

# Latin and Cyrillic letters, whose kind and case are the same in every version of Unicode, and signs behind them.
_PLAIN = r"^(?P<line>\n?)(?P<letters> ?[a-zA-ZÀ-ÖØ-öø-\x{24f}\x{400}-\x{481}\x{48a}-\x{52f}]+)(?P<signs>[!-&(-/:-@\[-`{-~]*)$"

# Beyond so many characters of known words and their ids, in bytes, the less used are forgotten, which bounds a worker's memory.
_MOST_CHARS = 16_000_000
_BATCH_BYTES = 4_000_000
_WORDS_PER_CALL = 16_384


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {byte: chr(byte if byte in printable else next(others)) for byte in range(256)}


def _binary(offsets: np.ndarray, data: pa.Buffer | bytes) -> pa.LargeBinaryArray:
    """The parts of ``data`` between neighbouring offsets."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def _offsets(column: pa.LargeBinaryArray) -> np.ndarray:
    return np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]


def _words(texts: pa.LargeBinaryArray, added: list[bytes]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Words of all texts, each with the white space before it, and where among them each text begins and the last ends.

    Signs behind ASCII letters are words of their own, unless a text holds one of
    the ``added`` tokens, which could be cut.
    """
    borders, raw = _offsets(texts), texts.buffers()[2]
    if borders[0] == borders[-1]:
        return _binary(np.zeros(1), b""), np.zeros(len(borders), np.int64)
    data = np.frombuffer(raw, np.uint8)[: borders[-1]]
    begins = _WHITE[data]
    begins[1:] &= ~begins[:-1]
    # The first bytes have too few before them to look back at; words may be longer than they need to be.
    begins[:3] = False
    behind = np.flatnonzero(begins[3:] & (data[2:-1] > 127)) + 3
    last = data[behind - 3].astype(np.int64) << 16 | data[behind - 2].astype(np.int64) << 8 | data[behind - 1]
    begins[behind[np.isin(last, _RARE_WHITE) | np.isin(last & 0xFFFF, _RARE_WHITE)]] = False
    whole = data.tobytes()
    if not any(token in whole for token in added):
        begins[1:] |= _SIGNS[data[1:]] & _LETTERS[data[:-1]]
    begins[borders[:-1][borders[:-1] < borders[-1]]] = True
    starts = np.append(np.flatnonzero(begins), borders[-1])
    return _binary(starts, raw), np.searchsorted(starts, borders)


class TextEncoder:
    """Encodes texts with the byte-level BPE tokenizer given as JSON, without adding special tokens.

    ``drops_white_space``: the tokenizer treats all white space alike, as a mere
    border between words.
    """

    def __init__(self, tokenizer_json: str, drops_white_space: bool = False):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._drops_white_space = drops_white_space
        special = [(i, t.content) for i, t in self._tokenizer.get_added_tokens_decoder().items() if t.special and not t.normalized]
        self._added = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._border_id, self._border = special[0] if special else (None, None)
        self._letters = _byte_letters()
        # The model alone, for parts of words with a zero byte between them.
        self._model = Tokenizer(self._tokenizer.model)
        self._model.pre_tokenizer = Split(self._letters[0], "isolated")
        (self._zero_id,) = self._model.encode(self._letters[0], add_special_tokens=False).ids
        self._known = self._ids = _binary(np.zeros(1), b"")
        self._uses, self._chars = np.zeros(0, np.int64), 0

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers; NULL counts as empty."""
        if self._chars > _MOST_CHARS:
            self._forget()
        words, borders = _words(pa.array([t or "" for t in texts], pa.large_string()).cast(pa.large_binary()), self._added)
        known = len(self._known)
        # Known words come first and so keep their places; new ones get the next.
        found = pa.concat_arrays([self._known, words]).dictionary_encode()
        places = found.indices[known:]
        self._known = found.dictionary
        self._ids = pa.concat_arrays([self._ids, self._learn(self._known[known:])])
        self._uses = np.append(self._uses, np.zeros(len(self._known) - known, np.int64)) + np.bincount(places, minlength=len(self._known))
        ids = self._ids.take(places)
        encoded = _binary(_offsets(ids)[borders], ids.buffers()[2] or b"").to_pylist()
        self._chars = self._known.nbytes + self._ids.nbytes
        return encoded

    def _forget(self) -> None:
        """Keeps the words used most, half of them by size; older uses count less and less."""
        order = np.argsort(-self._uses, kind="stable")
        sizes = 16 + np.diff(_offsets(self._known)) + np.diff(_offsets(self._ids))
        kept = np.sort(order[np.cumsum(sizes[order]) <= min(sizes.sum(), _MOST_CHARS) // 2])
        self._known, self._ids, self._uses = self._known.take(pa.array(kept)), self._ids.take(pa.array(kept)), self._uses[kept] // 2

    def _learn(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Ids of each word."""
        words = words.cast(pa.large_string())
        forms = words
        if self._tokenizer.normalizer:
            normal = self._tokenizer.normalizer.normalize_str("\0".join(words.to_pylist())).split("\0")
            if len(normal) != len(words):
                normal = [self._tokenizer.normalizer.normalize_str(word) for word in words.to_pylist()]
            forms = pa.array(normal, pa.large_string())
        if self._drops_white_space:
            forms = pc.ascii_trim_whitespace(forms)
        parts = pc.extract_regex(forms, _PLAIN)
        plain = parts.is_valid()
        fields = parts.filter(plain).flatten()
        different = pa.concat_arrays(fields).dictionary_encode()
        ids = self._part_ids(different.dictionary.to_pylist()).take(different.indices)
        n = len(fields[0])
        ids = pc.binary_join_element_wise(ids[:n], ids[n : 2 * n], ids[2 * n :], pa.scalar(b"", pa.large_binary()))
        odd = self._odd_ids(words.filter(pc.invert(plain)).to_pylist())
        order = np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")
        return pa.concat_arrays([ids, odd]).take(pa.array(np.argsort(order)))

    def _part_ids(self, parts: list[str]) -> pa.LargeBinaryArray:
        """Ids of what the tokenizer's model sees as one word each."""
        letters = "\0".join(parts).encode().decode("latin-1").translate(self._letters).split(self._letters[0]) if parts else []
        return _between(self._model, self._letters[0], self._zero_id, letters)

    def _odd_ids(self, words: list[str]) -> pa.LargeBinaryArray:
        if self._border and not any(self._border in word for word in words):
            return _between(self._tokenizer, self._border, self._border_id, words)
        encoded = [np.array(e.ids, "<u4").tobytes() for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return pa.array(encoded, pa.large_binary())


def _between(tokenizer: Tokenizer, border: str, border_id: int, words: list[str]) -> pa.LargeBinaryArray:
    """Ids of each word, many in one call with a token between them that none of them holds."""
    found = [_binary(np.zeros(1), b"")]
    for at in range(0, len(words), _WORDS_PER_CALL):
        joined = border.join(words[at : at + _WORDS_PER_CALL])
        ids = np.array(tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
        is_border = ids == border_id
        ends = np.flatnonzero(is_border)
        offsets = np.concatenate([[0], ends - np.arange(len(ends)), [len(ids) - len(ends)]])
        found.append(_binary(4 * offsets, ids[~is_border].tobytes()))
    return pa.concat_arrays(found)


def text_batches(batches: Iterable[pa.RecordBatch], column: int = 1) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have few megabytes together, or a single row with a longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        number = np.cumsum(sizes) // _BATCH_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str, drops_white_space: bool = False) -> TextEncoder:
    """The process's encoder for a tokenizer, kept from task to task with the words it knows."""
    return TextEncoder(tokenizer_json, drops_white_space)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text; jobs send it to the executors, which need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()
