"""Token counts of whole texts by a finite-state transducer.

A byte-pair tokenizer is compiled, as far as texts need it, into a deterministic
transducer.  After each byte it knows how many tokens the bytes so far make; its
state holds the places where the next token may have begun, with the token before
each.  A token may follow another exactly if encoding the two together gives the
two again.  Transitions carry the change in the number of tokens, which can be
negative when a byte completes a longer token.

At some places a token ends whatever stands further off: before white space that
follows other characters, and between letters that no token of the vocabulary spans
there.  So what a chunk of text does to a count is a short map: the text up to its
first such place, the tokens from there to its last, and the text after.  Composing
maps is associative.  Long texts are cut into chunks that tasks read in parallel, and
runs of neighbouring maps are composed level by level, as in the first half of a
parallel prefix scan; its second half would only give the counts up to each chunk.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcredit.llm import documents
from adcredit.llm.token_ids import read_tokenizer

CHUNK_CHARS = 1 << 16
# So many neighbouring maps are composed by one task.
FAN_IN = 256
# No string that Spark holds is longer.
_LONGEST_TEXT = 1 << 31
MOST_TOKENS = 512

# White space as tokenizers see it: Python's, without the separators 1C to 1F.
WORDS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")

# The split of byte-level BPE: contractions, then words, numbers, other signs and white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_IN_WORD = regex.compile(r"(?<=\p{L}{3})(?=\p{L})")

# States and known words are forgotten beyond these numbers, which bounds a worker's memory.
_MOST_STATES = 200_000
_MOST_WORDS = 500_000


# What stands in for the merge that makes a single byte.
_BYTE = (-1, b"", b"")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable Latin-1 itself, others from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class CountingTransducer:
    """Counts the tokens of one piece of text, byte by byte."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        # Each token's halves, and the rank of the merge that makes it; single bytes are there from the start.
        self._made = {a + b: (rank, a, b) for rank, (a, b) in enumerate(merges)}
        self._tokens = {bytes([b]) for b in range(256)} | self._made.keys()
        self._openings = {token[:n] for token in self._tokens for n in range(1, len(token))}
        self._follows: dict[tuple[bytes, bytes], bool] = {}
        self._reset()

    def _reset(self) -> None:
        start = ((b"", b"", 0),)
        self._numbers, self._states, self._moves = {start: 0}, [start], [{}]

    def longest(self) -> int:
        """Bytes of the longest token."""
        return max(map(len, self._tokens))

    def reach(self, text: bytes, start: int) -> int:
        """Where the longest token that can begin at ``start`` ends."""
        end = furthest = start + 1
        while end < len(text) and text[start:end] in self._openings:
            end += 1
            if text[start:end] in self._tokens:
                furthest = end
        return furthest

    def _may_follow(self, before: bytes, token: bytes) -> bool:
        """Whether encoding the two tokens' bytes together gives the two again.

        Walks back through the merges that made them, last one first, and looks
        for a merge across their border that would have come earlier.  Of equal
        merges the left one comes first.
        """
        if not before:
            return True
        if (known := self._follows.get((before, token))) is None:
            left, right, until = before, token, len(self._ranks)
            while known is None:
                if self._ranks.get((left, right), until) < until:
                    known = False
                elif len(left) == len(right) == 1:
                    known = True
                else:
                    left_made, right_made = self._made.get(left, _BYTE), self._made.get(right, _BYTE)
                    if left_made[0] > right_made[0]:
                        until, left = left_made[0], left_made[2]
                    else:
                        until, right = right_made[0] + 1, right_made[1]
            self._follows[before, token] = known
        return known

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """Adds the transition of ``state`` for ``byte``: the next state and the change in the number of tokens."""
        still_open, ended = [], None
        for begun, before, since in self._states[state]:
            token = begun + bytes([byte])
            if ended is None and token in self._tokens and self._may_follow(before, token):
                ended = (token, 1 - since)
            if token in self._openings:
                still_open.append((token, before, since))
        token, change = ended
        key = (*((begun, before, since + change) for begun, before, since in still_open), (b"", token, 0))
        if (number := self._numbers.get(key)) is None:
            number = self._numbers[key] = len(self._states)
            self._states.append(key)
            self._moves.append({})
        self._moves[state][byte] = (number, change)
        return number, change

    def count(self, piece: bytes) -> int:
        if len(self._states) > _MOST_STATES or len(self._follows) > 10 * _MOST_STATES:
            self._follows.clear()
            self._reset()
        state = tokens = 0
        for byte in piece:
            state, change = self._moves[state].get(byte) or self._compile(state, byte)
            tokens += change
        return tokens


class TokenCounter:
    """Counts the tokens that a byte-level BPE tokenizer, given as JSON, makes of texts."""

    def __init__(self, tokenizer_json: str):
        described = json.loads(tokenizer_json)
        splits = described["pre_tokenizer"]
        if described["model"]["type"] != "BPE" or splits["type"] != "ByteLevel" or splits["add_prefix_space"] or described["normalizer"]:
            raise ValueError("only byte-level BPE without normalisation or prefix space can be compiled")
        letters = _byte_letters()
        merges = [m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"]]
        self._transducer = CountingTransducer([tuple(bytes(letters[c] for c in half) for half in m) for m in merges])
        self._pieces = regex.compile(PIECES)
        added = [t["content"] for t in described["added_tokens"]]
        self._added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self._longest = max(self._transducer.longest(), *(len(a.encode()) for a in added), 0)
        self._known: dict[str, int] = {}

    def _count_word(self, word: str) -> int:
        texts = self._added.split(word) if self._added else [word]
        return len(texts) - 1 + sum(self._transducer.count(p.encode()) for t in texts for p in self._pieces.findall(t))

    def _words(self, words: list[str]) -> int:
        known = self._known
        if len(known) > _MOST_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._count_word(word)
        return sum(map(known.__getitem__, words))

    def count(self, text: str) -> int:
        return self._words(WORDS.findall(text))

    def _token_ends(self, text: str) -> list[int]:
        """Places between letters where a token ends whatever stands before and after ``text``.

        No token spans them.  Three letters stand before each, so it is inside a word
        and not in a contraction, and the rest of the word is split like a word of its own.
        """
        raw, found, at, spanned = text.encode(), [], 0, 0
        inside = {m.start() for m in _IN_WORD.finditer(text)}
        for m in self._added.finditer(text) if self._added else ():
            inside.difference_update(range(m.start(), m.end()))
        for place, char in enumerate(text):
            # Tokens that begin before the text, or added ones cut off by its ends, reach no further than the longest.
            if spanned <= at and place in inside and self._longest <= at <= len(raw) - self._longest:
                found.append(place)
            for _ in char.encode():
                spanned = max(spanned, self._transducer.reach(raw, at))
                at += 1
        return found

    def chunk_map(self, chunk: str) -> tuple[str, int | None, str]:
        """What the chunk does to a count: text before its first certain border, tokens up to the last, text after."""
        words = WORDS.findall(chunk)
        if len(words) > 1:
            return words[0], self._words(words[1:-1]), words[-1]
        if ends := self._token_ends(chunk):
            return chunk[: ends[0]], self._count_word(chunk[ends[0] : ends[-1]]), chunk[ends[-1] :]
        return chunk, None, ""

    def compose(self, left: tuple, right: tuple) -> tuple[str, int | None, str]:
        """The map of two neighbouring chunks together; associative."""
        if left[1] is None:
            return left[0] + right[0], right[1], right[2]
        if right[1] is None:
            return left[0], left[1], left[2] + right[0]
        return left[0], left[1] + self.count(left[2] + right[0]) + right[1], right[2]

    def total(self, chunk: tuple) -> int:
        head, inner, tail = chunk
        return self.count(head) + (inner or 0) + self.count(tail)


@lru_cache(maxsize=1)
def counter(tokenizer_json: str) -> TokenCounter:
    """The process's counter, kept from task to task with the states and words it knows."""
    return TokenCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", chunk_chars: int = CHUNK_CHARS, fan_in: int = FAN_IN) -> DataFrame:
    """``(id_col, n_bytes, n_tokens)`` for every row of ``docs``.

    Counts equal those of the tokenizers library without added special tokens;
    strings of special tokens inside a text count as one token each.  NULL counts
    as empty.  Rows that repeat an id stay apart.  Other columns are not read.
    Texts over ``chunk_chars`` characters are counted in chunks, of which one task
    composes ``fan_in`` at a time.  A long run of one sign repeated has no certain
    border, so its text is joined again and counted by one task.
    """

    @F.pandas_udf("long")
    def whole(texts: pd.Series) -> pd.Series:
        return texts.map(counter(tokenizer_json).count).astype("int64")

    def maps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of = counter(tokenizer_json).chunk_map
        for batch in batches:
            found = [of(chunk) for chunk in batch["chunk"]]
            yield batch.drop(columns="chunk").assign(
                head=[m[0] for m in found], inner=pd.array([m[1] for m in found], "Int64"), tail=[m[2] for m in found]
            )

    def composed(chunks: pd.DataFrame) -> pd.DataFrame:
        chunks = chunks.sort_values("number")
        ordered = [(h, None if pd.isna(n) else int(n), t) for h, n, t in zip(chunks["head"], chunks["inner"], chunks["tail"])]
        head, inner, tail = reduce(counter(tokenizer_json).compose, ordered)
        run = chunks[["row", "id", "n_bytes", "number"]].iloc[:1]
        return run.assign(number=run["number"] // fan_in, head=[head], inner=pd.array([inner], "Int64"), tail=[tail])

    @F.pandas_udf("long")
    def total(heads: pd.Series, inners: pd.Series, tails: pd.Series) -> pd.Series:
        maps = zip(heads, inners.fillna(0).astype("int64"), tails)
        return pd.Series([counter(tokenizer_json).total(m) for m in maps], dtype="int64")

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("n_bytes", F.octet_length("text").cast("long"))
    is_long = F.char_length("text") > chunk_chars
    short = texts.where(~is_long).select("id", "n_bytes", whole("text").alias("n_tokens"))
    starts = F.sequence(F.lit(0), F.floor((F.char_length("text") - 1) / chunk_chars).cast("int"))
    id_type = docs.schema[id_col].dataType.simpleString()
    map_type = f"row long, id {id_type}, n_bytes long, number int, head string, inner long, tail string"
    long = (
        texts.where(is_long)
        .withColumn("row", F.monotonically_increasing_id())
        .select("row", "id", "n_bytes", "text", F.explode(starts).alias("number"))
        .select("row", "id", "n_bytes", "number", F.substring("text", F.col("number") * chunk_chars + 1, F.lit(chunk_chars)).alias("chunk"))
        .repartition("row", "number")
        .mapInPandas(maps, map_type)
    )
    covered = chunk_chars
    while covered < _LONGEST_TEXT:
        long = long.groupBy("row", F.floor(F.col("number") / fan_in)).applyInPandas(composed, map_type)
        covered *= fan_in
    long = long.select("id", "n_bytes", total("head", "inner", "tail").alias("n_tokens"))
    return short.unionByName(long).withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and byte-level BPE tokens of all ``documents``, and whether they exceed 512 tokens."""
    tokenizer = read_tokenizer(documents.tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return count_tokens(documents.read(spark, tables_dir), tokenizer).withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)
