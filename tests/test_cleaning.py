"""Attribution by person and the reports on cleaned data, against plain SQL over known persons."""

from __future__ import annotations

import pytest

from adcredit.plans import cleaning, people
from adcredit.plans.leads import source_scope
from adcredit.plans.sqltext import ALL_SPEND, PAID_LIST, SALE_OR_WON
from adcredit.sources import read_lead_opens, read_leads, read_sessions
from adcredit.sources.sinks import output_path
from tests.conftest import assert_same_rows, check_against_sql, duck_for


def _with_persons(tables: str, keep: str = "true"):
    """A connection with ``opens``, and ``persons`` and ``lead_persons`` found by joining sets one by one."""
    con = duck_for(tables)
    con.execute(f"CREATE VIEW opens AS SELECT * FROM '{tables}/lead_opens.parquet'")
    parent: dict[str, str] = {}

    def root(v: str) -> str:
        while parent.setdefault(v, v) != v:
            v = parent[v]
        return v

    first: dict[str, str] = {}
    links = f"SELECT lead_id, visitor_id FROM leads UNION ALL SELECT lead_id, visitor_id FROM opens UNION ALL SELECT NULL, visitor_id FROM sessions"
    for lead, v in con.execute(f"SELECT * FROM ({links}) WHERE visitor_id IS NOT NULL AND {keep}").fetchall():
        a, b = root(v), root(first.setdefault(lead, v) if lead is not None else v)
        parent[max(a, b)] = min(a, b)
    con.execute("CREATE TABLE persons (visitor_id VARCHAR, person_id VARCHAR)")
    con.execute("CREATE TABLE lead_persons (lead_id VARCHAR, person_id VARCHAR)")
    for table, rows in (("persons", [(v, root(v)) for v in parent]), ("lead_persons", [(lead, root(v)) for lead, v in first.items()])):
        con.execute(f"INSERT INTO {table} SELECT unnest(?), unnest(?)", [list(c) for c in zip(*rows)])
    return con


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_person_attribution(spark, data_root, which):
    tables = str(data_root / which)
    expected = _with_persons(tables).execute(
        f"""
        WITH v AS (
          SELECT person_id, s.* FROM sessions s JOIN persons USING (visitor_id) WHERE medium IN {PAID_LIST}
          QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY visit_date DESC NULLS FIRST,
            source NULLS LAST, medium NULLS LAST, campaign NULLS LAST, visitor_id) = 1
        ), l AS (SELECT person_id, leads.* FROM leads JOIN lead_persons USING (lead_id))
        SELECT v.person_id, v.visitor_id, visit_date, source, medium, campaign,
               l.visitor_id, lead_id, created_at, amount, closing_reason, status_id
        FROM v LEFT JOIN l ON l.person_id = v.person_id AND created_at >= visit_date
        """
    )
    assert_same_rows(people.person_last_paid_click(spark, tables).collect(), expected.fetchall())


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_invalid_click_spend(spark, data_root, which):
    tables = str(data_root / which)
    check_against_sql(cleaning.invalid_click_spend(spark, tables), tables, cleaning.INVALID_CLICK_SPEND_SQL)


BAD = """visitor_id IN (SELECT visitor_id FROM sessions WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL
                        GROUP BY visitor_id, CAST(visit_date AS DATE) HAVING count(*) > 50)"""
FOLD = r"lower(regexp_replace({0}, '^\s+|\s+$', '', 'g')) AS utm_{0}"


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_clean_campaign_performance(spark, data_root, which):
    tables = str(data_root / which)
    con = _with_persons(tables, f"NOT {BAD}")
    tags = "utm_source, utm_medium, utm_campaign"
    spend = ALL_SPEND
    for t in ("source", "medium", "campaign"):
        spend = spend.replace(f"utm_{t}", FOLD.format(f"utm_{t}").replace("utm_utm", "utm"))
    expected = con.execute(
        f"""
        WITH v AS (
          SELECT person_id, visit_date, {", ".join(FOLD.format(t) for t in ("source", "medium", "campaign"))}
          FROM sessions JOIN persons USING (visitor_id) WHERE visit_date IS NOT NULL
        ), p AS (SELECT * FROM v WHERE utm_medium IN {PAID_LIST}),
        l AS (
          SELECT person_id, leads_ordered.* FROM leads_ordered LEFT JOIN lead_persons USING (lead_id)
          WHERE visitor_id IS NULL OR NOT {BAD}
          QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY file_row_number DESC) = 1
        ), c AS (
          SELECT l.*, p.* EXCLUDE (person_id) FROM l JOIN p ON p.person_id = l.person_id AND visit_date <= created_at
          QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY visit_date DESC,
            utm_source NULLS LAST, utm_medium NULLS LAST, utm_campaign NULLS LAST) = 1
        ), a AS (SELECT CAST(visit_date AS DATE) AS day, {tags}, count(DISTINCT person_id) AS visitors FROM p GROUP BY ALL),
        b AS (
          SELECT CAST(visit_date AS DATE) AS day, {tags}, count(*) AS leads, count(*) FILTER {SALE_OR_WON.replace("(", "(WHERE ", 1)} AS purchases,
                 sum(amount) AS revenue FROM c GROUP BY ALL
        ), s AS (SELECT campaign_date AS day, {tags}, sum(daily_spent) AS cost FROM {spend} GROUP BY ALL),
        u AS (
          SELECT day, {tags}, visitors, NULL AS cost, NULL AS leads, NULL AS purchases, NULL AS revenue FROM a
          UNION ALL SELECT day, {tags}, NULL, NULL, leads, purchases, revenue FROM b
          UNION ALL SELECT day, {tags}, NULL, cost, NULL, NULL, NULL FROM s
        )
        SELECT day, {tags}, CAST(sum(visitors) AS BIGINT), CAST(sum(cost) AS BIGINT),
               CASE WHEN sum(visitors) > 0 THEN CAST(coalesce(sum(leads), 0) AS BIGINT) END,
               CASE WHEN sum(visitors) > 0 THEN CAST(coalesce(sum(purchases), 0) AS BIGINT) END, CAST(sum(revenue) AS BIGINT)
        FROM u GROUP BY ALL
        """
    )
    assert_same_rows(cleaning.clean_campaign_performance(spark, tables).collect(), expected.fetchall())


def test_persons_are_not_joined_with_their_sizes_in_reports(spark, data_root):
    """Reports don't use the number of a person's ids; the join for it shuffled every visitor twice."""
    tables = str(data_root / "sf0.001")
    visitors, _ = people.people_of(read_sessions(spark, tables), read_leads(spark, tables), read_lead_opens(spark, tables))
    assert visitors.columns == ["visitor_id", "person_id"]
    assert "Join" not in visitors._jdf.queryExecution().optimizedPlan().toString()


def test_crawlers_are_stored_so_that_their_number_is_known(spark, data_root):
    tables = str(data_root / "sf0.01")
    cleaning.clean_campaign_performance(spark, tables)
    stored = spark.read.parquet(output_path(spark, f"set_aside/visitors/src={source_scope(tables)}"))
    bad = duck_for(tables).execute(f"SELECT DISTINCT visitor_id FROM sessions WHERE {BAD}").fetchall()
    assert len(bad) > 0
    assert_same_rows(stored.collect(), bad)
