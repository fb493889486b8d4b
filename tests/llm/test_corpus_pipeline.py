"""Every stage of the corpus pipeline on documents made up for the test, with copies, bad text and odd rows among them."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from adcredit.llm import quality_model
from adcredit.llm.quality_model import log_likelihoods, train
from tests.conftest import assert_same_rows

WORDS = "the plan of a river and its stone was old but nobody in town would say who built it there first".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(rng: random.Random, n: int = 250) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "ly", "s", "er"]) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, scratch):
    rng = random.Random(11)
    texts = {i: _prose(rng) for i in range(200)}
    # Deliberately corrupted text: signs after every word.
    texts |= {300 + i: _prose(rng).replace(" ", "$$ %") for i in range(20)}
    texts |= {400 + i: texts[i].replace(" ", "\n", 3) for i in range(10)}
    # One word more at the end of a long text leaves nearly the same shingles.
    long = {i: _prose(rng, 6000) for i in range(500, 505)}
    texts |= long | {i + 100: f"{text} end" for i, text in long.items()} | {700: None, 701: ""}
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in texts.items()]
    folder = str(scratch / "corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(120)], "doc_id long, quality long, toxic long").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_does_its_part(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    ids = {"start": Counter(r.doc_id for r in docs.collect())}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        docs = docs.checkpoint()
        ids[name] = Counter(r.doc_id for r in docs.select("doc_id").collect())
    assert ids["start"] - ids["quality"] == Counter(range(300, 320))
    gone = ids["quality"] - ids["exact_duplicates"]
    assert gone == Counter([*range(400, 410), 701])
    assert {*range(600, 605)} <= {*(ids["exact_duplicates"] - ids["near_duplicates"])}
    assert ids["near_duplicates"].keys() >= {*range(500, 505)}
    assert max(ids["mix"].values()) > 1 and ids["mix"].keys() < ids["near_duplicates"].keys()

    packed = corpus_pipeline.run(spark, tables).collect()
    assert Counter(p.doc_id for p in packed if p.start == 0) == ids["mix"]
    assert max(p.offset + p.length for p in packed) <= 1024


def test_no_documents(spark, tables, scratch):
    folder = str(scratch / "empty-corpus")
    for table in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{table}.parquet").limit(0).write.parquet(f"{folder}/{table}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_likelihoods_of_shuffled_documents_do_not_depend_on_the_model_s_shards(spark, tables, monkeypatch):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").where("doc_id < 60")
    model = train(docs, "text", 3)
    whole = log_likelihoods(docs, "text", model, 3).select("doc_id", "log_likelihood").collect()
    monkeypatch.setattr(quality_model, "SHARD_ENTRIES", 200)
    shards = log_likelihoods(docs.repartition(7), "text", model, 3).select("doc_id", "log_likelihood").collect()
    assert_same_rows(shards, whole)
