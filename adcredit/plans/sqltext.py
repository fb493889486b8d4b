"""Small builders for the plain-SQL statements kept beside the jobs.

The statements use only portable SQL plus integer floor division (``//``),
which is how an exact half-away-from-zero rounding of a ratio is spelled
without relying on an engine's decimal division.
"""

from __future__ import annotations

# utm_medium values that mark a paid visit, as an SQL list.
PAID_LIST = "('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')"

SALE_OR_WON = "(closing_reason = 'Успешная продажа' OR status_id = 142)"
DONE_OR_WON = "(closing_reason = 'Успешно реализовано' OR status_id = 142)"
SALE_ONLY = "(closing_reason = 'Успешная продажа')"


def ratio(num: str, den: str, mult: int = 1, places: int = 2, positive_only: bool = False) -> str:
    """round_half_away(num * mult / den, places) as DOUBLE, NULL on a bad divisor."""
    scale = 10**places
    n = f"(CAST({num} AS HUGEINT) * {mult * scale})"
    d = f"CAST({den} AS HUGEINT)"
    test = ">" if positive_only else "<>"
    return (
        f"(CASE WHEN {d} {test} 0 THEN CAST(sign({n}) * sign({d}) * "
        f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DOUBLE) / {scale} END)"
    )


def pct(num: str, den: str, places: int = 2, positive_only: bool = False) -> str:
    return ratio(num, den, 100, places, positive_only)


def last_visit(visit_filter: str) -> str:
    """Each visitor's latest eligible visit, with utm_* names."""
    return f"""
SELECT visitor_id, visit_date, source AS utm_source, medium AS utm_medium, campaign AS utm_campaign
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY visitor_id
      ORDER BY visit_date DESC NULLS FIRST, source ASC NULLS LAST,
               medium ASC NULLS LAST, campaign ASC NULLS LAST) AS rn
  FROM sessions WHERE {visit_filter}
) WHERE rn = 1
"""


def one_lead(visit_filter: str) -> str:
    """Last eligible visit per visitor with its earliest qualifying lead."""
    return f"""
SELECT visitor_id, visit_date, utm_source, utm_medium, utm_campaign,
       lead_id, created_at, amount, closing_reason, status_id
FROM (
  SELECT p.*, l.lead_id, l.created_at, l.amount, l.closing_reason, l.status_id,
         row_number() OVER (
           PARTITION BY p.visitor_id
           ORDER BY l.created_at NULLS LAST, l.lead_id NULLS LAST, l.amount NULLS LAST,
                    l.status_id NULLS LAST, l.closing_reason NULLS LAST) AS lrn
  FROM ({last_visit(visit_filter)}) p
  LEFT JOIN leads l ON p.visitor_id = l.visitor_id AND p.visit_date <= l.created_at
) WHERE lrn = 1
"""


PAID = f"medium IN {PAID_LIST}"
NOT_ORGANIC = "medium IS NOT NULL AND medium <> 'organic'"

ALL_SPEND = """
(SELECT campaign_date, utm_source, utm_medium, utm_campaign, daily_spent, 'vk' AS ad_platform FROM vk_ads
 UNION ALL
 SELECT campaign_date, utm_source, utm_medium, utm_campaign, daily_spent, 'yandex' AS ad_platform FROM ya_ads)
"""


def funnel_with_spend(period_visit: str, period_spend: str, period_name: str) -> str:
    """Attributed funnel merged with all spend per period and UTM triple."""
    return f"""
SELECT {period_name}, utm_source, utm_medium, utm_campaign,
       CAST(sum(visitors_count) AS BIGINT) AS visitors_count,
       CAST(sum(total_cost) AS BIGINT) AS total_cost,
       CAST(sum(leads_count) AS BIGINT) AS leads_count,
       CAST(sum(purchases_count) AS BIGINT) AS purchases_count,
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM (
  SELECT {period_visit} AS {period_name}, utm_source, utm_medium, utm_campaign,
         count(visitor_id) AS visitors_count, NULL AS total_cost, count(lead_id) AS leads_count,
         sum(CASE WHEN {SALE_OR_WON} THEN 1 ELSE 0 END) AS purchases_count,
         sum(amount) AS revenue
  FROM ({one_lead(PAID)})
  GROUP BY ALL
  UNION ALL
  SELECT {period_spend} AS {period_name}, utm_source, utm_medium, utm_campaign,
         NULL, daily_spent, NULL, NULL, NULL
  FROM {ALL_SPEND}
)
GROUP BY ALL
"""
