"""The filter audit against a plain run of the filters in every order. All rows are made up for the test."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from adcredit.llm.filter_audit import audit_filters, document_filter_audit, neighbour_swaps, text_faults
from tests.conftest import assert_same_rows

FILTERS = "ABCD"
SCHEMA = "part string, A boolean, B boolean, C boolean, D boolean, good boolean, mask long, step int"


def _expected(rows):
    for part in {r[0] for r in rows}:
        own = [(dict(zip(FILTERS, r[1:5])), r[5]) for r in rows if r[0] == part]
        runs, shapley = [], dict.fromkeys(FILTERS, 0)
        for order in itertools.permutations(FILTERS):
            left = own
            for step, name in enumerate(order, 1):
                removed = [r for r in left if r[0][name]]
                left = [r for r in left if not r[0][name]]
                shapley[name] += len(removed)
                redundant = sum(bool(r[0][name]) for r in own) - len(removed)
                unique = sum([n for n in FILTERS if r[0][n]] == [name] for r in own)
                runs.append([part, list(order), step, len(left), len(removed), redundant, unique, sum(r[1] is True for r in removed), name])
        for *run, name in runs:
            yield (*run, shapley[name])


def test_every_order_matches_a_plain_run(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["x", "y", None]), *(rng.choice([True, False, False, None]) for _ in range(5)), 7, 9) for _ in range(200)]
    rows += [("all pass", False, None, False, False, None, None, None), ("one fault", False, True, False, False, True, 1, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = audit_filters(docs, F.col("part"), {n: F.col(n) for n in FILTERS}, {"good": F.col("good")})
    columns = ["part", "filters", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "shapley"]
    assert_same_rows(got.select(columns).collect(), _expected(rows))
    assert audit_filters(docs.limit(0), F.col("part"), {"A": F.col("A")}, {}).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 5])
def test_neighbour_swaps_meet_every_order_once(n):
    order = list(range(n))
    met = [tuple(order)]
    for at in neighbour_swaps(n):
        order[at], order[at + 1] = order[at + 1], order[at]
        met.append(tuple(order))
    assert sorted(met) == list(itertools.permutations(range(n)))


def test_text_faults(spark):
    many = " ".join(f"word{i}" for i in range(200))
    texts = {
        1: (many, ""),
        2: (many, "copy"),
        3: (many.replace(" ", " \x0b\n"), ""),
        4: (many.rsplit(" ", 1)[0], "short"),
        5: (f"\n{'one two three ' * 100}", "repetitive"),
        6: (f"{many} {'A' * 40}", "shouting"),
        7: (f"{many} 5%", "markup"),
        8: (None, "short"),
        9: ("", "short copy"),
        10: (f"{many} é{'ÄÖ' * 50}", ""),
    }
    rows = [(i, t, "s", None) for i, (t, _) in texts.items()]
    rows += [(1, many, "s", None), (None, many, None, None)]
    got = text_faults(spark.createDataFrame(rows, "doc_id long, text string, source string, hash1 string"))
    faults = ["short", "repetitive", "shouting", "markup", "copy"]
    found = [(r.doc_id, " ".join(f for f in faults if r[f])) for r in got.collect()]
    assert_same_rows(found, [*((i, f) for i, (_, f) in texts.items()), (1, ""), (None, "")])


def test_documents_without_labels_are_counted(spark, data_root):
    got = document_filter_audit(spark, str(data_root / "odd"))
    documents = spark.read.parquet(str(data_root / "odd" / "documents.parquet"))
    first = got.where("step = 1 AND filter_order = 'EDCBA'").agg(F.sum("kept") + F.sum("removed")).first()[0]
    assert first == documents.count()
    assert got.count() == 600 * documents.select(F.coalesce("source", F.lit(""))).distinct().count()
