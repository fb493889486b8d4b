"""Fingerprints of documents against plain versions written for the test, one byte or bit at a time.

All texts here are made up.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
import zlib

import pytest
import xxhash

from adcredit.llm.piecewise_hash import document_fingerprints
from adcredit.llm.simhash_dedup import near_duplicates

LETTERS = string.ascii_uppercase + string.ascii_lowercase + " é\n"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(11)
    prose = lambda n: "".join(rng.choice(LETTERS) for _ in range(n))
    found = {i * 3 - 20: prose(rng.randrange(2_000)) for i in range(40)}
    return found | {500: None, 501: "", 502: "x", 503: "Two words", 504: "two  WORDS", 505: prose(20_000), 506: found[1]}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("digests")
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5).write.parquet(str(path / "documents.parquet"))
    return str(path)


def _simhash(text: str | None) -> str:
    lowered = "".join(c.lower() if c in string.ascii_uppercase else c for c in text or "")
    words = re.findall(r"[^ \t\n\v\f\r]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def test_near_duplicate_fingerprints(spark, folder, texts):
    got = {r.doc_id: r.fingerprint for r in near_duplicates(spark.read.parquet(f"{folder}/documents.parquet")).collect()}
    assert got == {i: _simhash(t) for i, t in texts.items()}


def _fingerprint(text: str) -> str:
    raw, sizes = text.encode(), []
    for i in range(len(raw)):
        h = 0
        for b in raw[max(0, i - 6) : i + 1]:
            h = (h * 0x01000193 + b) % 2**32
        h = h * 0x9E3779B1 % 2**32
        h = (h ^ h >> 15) * 0x01000193 % 2**32
        sizes.append(32 - h.bit_length())
    level = next(n for n in range(34) if sum(s >= n for s in sizes) <= 64)
    signatures = []
    for n in (level, level + 1):
        piece, signature = b"", ""
        for i, size in enumerate(sizes):
            piece += raw[i : i + 1]
            if size >= n or i == len(raw) - 1:
                signature += (string.ascii_letters + string.digits + "+/")[zlib.crc32(piece) >> 26]
                piece = b""
        signatures.append(signature)
    return ":".join([str(level), *signatures])


def _likeness(a: str, b: str) -> float:
    (i, *own), (j, *other) = a.split(":"), b.split(":")
    pairs = {0: (own[0], other[0]), 1: (own[0], other[1]), -1: (own[1], other[0])}
    if int(i) - int(j) not in pairs:
        return float(a == b)
    left, right = pairs[int(i) - int(j)]
    row = list(range(len(right) + 1))
    for x, c in enumerate(left, 1):
        last, row[0] = row[0], x
        for y, d in enumerate(right, 1):
            last, row[y] = row[y], min(row[y] + 1, row[y - 1] + 1, last + (c != d))
    return 1 - row[-1] / max(len(left), len(right)) if left or right else 1.0


def test_fingerprints_of_texts_their_edits_and_the_next_document(spark, folder, texts):
    order = sorted(texts, reverse=True)
    got = {r.doc_id: r for r in document_fingerprints(spark, folder).collect()}
    assert set(got) == set(texts)
    for place, doc in enumerate(order):
        text, following = texts[doc] or "", texts[order[(place + 1) % len(order)]] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        own, changed, after = map(_fingerprint, (text, edited, following))
        row = got[doc]
        assert (row.n_chars, row.fingerprint, row.edited_fingerprint) == (len(text), own, changed)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.near_edited == pytest.approx(_likeness(own, changed))
        assert row.near_next == pytest.approx(_likeness(own, after))
