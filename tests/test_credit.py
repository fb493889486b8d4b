"""Model comparison, credit history, creatives and identities against plain statements and brute force."""

from __future__ import annotations

import pytest

from adcredit.plans import creatives, credit, multitouch, people
from tests.conftest import assert_same_rows, check_against_sql, duck_for


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_models_agree_with_plain_statement(spark, data_root, which):
    tables = str(data_root / which)
    rows = credit.multi_touch_model_comparison(spark, tables).collect()
    five = [m for m in credit.MODELS if m != "markov"]
    expected = duck_for(tables).execute(credit.FIVE_MODELS_CREDIT_SQL).fetchall()

    def close(table):
        return [(source, *[round(float(x), 4) for x in values]) for source, *values in table]

    assert_same_rows(close([(r.utm_source, *[r[m] for m in five]) for r in rows]), close(expected))
    markov = {r.utm_source: r.credited_conversions for r in multitouch.markov_channel_attribution(spark, tables).collect()}
    visitors = sum(r.last_click for r in rows)
    for m in credit.MODELS:
        assert sum(r[m] for r in rows) == pytest.approx(visitors)
    for r in rows:
        assert r.markov == pytest.approx(markov[r.utm_source or "null"])
        for m in credit.MODELS[1:]:
            rank = {k: 1 + sum(round(o[k], 6) > round(r[k], 6) for o in rows) for k in ("last_click", m)}
            assert (r.last_click_rank, r[f"{m}_rank_change"]) == (rank["last_click"], rank["last_click"] - rank[m])


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_credit_history(spark, data_root, which):
    tables = str(data_root / which)
    check_against_sql(credit.attribution_credit_history(spark, tables), tables, credit.ATTRIBUTION_CREDIT_HISTORY_SQL)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_creatives(spark, data_root, which):
    tables = str(data_root / which)
    check_against_sql(creatives.ad_creative_comparison(spark, tables), tables, creatives.AD_CREATIVE_COMPARISON_SQL)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_people(spark, data_root, which):
    tables = str(data_root / which)
    con = duck_for(tables)
    opens = f"SELECT lead_id, visitor_id FROM read_parquet('{tables}/lead_opens.parquet')"
    links = con.execute(f"SELECT lead_id, visitor_id FROM leads UNION ALL {opens}").fetchall()
    parent = {v: v for (v,) in con.execute("SELECT DISTINCT visitor_id FROM sessions").fetchall() if v is not None}

    def root(v):
        while parent.setdefault(v, v) != v:
            v = parent[v]
        return v

    first = {}
    for lead, v in links:
        if v is not None:
            a, b = root(v), root(first.setdefault(lead, v) if lead is not None else v)
            parent[max(a, b)] = min(a, b)
    size = {}
    for v in parent:
        size[root(v)] = size.get(root(v), 0) + 1
    got = people.visitor_identity_stitching(spark, tables).collect()
    assert_same_rows(got, [(v, root(v), size[root(v)]) for v in parent])
