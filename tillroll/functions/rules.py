"""Business rules: product categories and customer segments.

Both rule sets are ordered lists evaluated first-match-wins, compiled into a
single ``CASE WHEN`` chain so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product category keywords, in priority order: the first keyword contained in
# the upper-cased description decides the category.
CATEGORY_RULES: list[tuple[str, str]] = [
    ("GLASS", "Home & Decoration"),
    ("WOODEN", "Home & Decoration"),
    ("METAL", "Home & Decoration"),
    ("CERAMIC", "Home & Decoration"),
    ("SET", "Sets & Bundles"),
    ("BAG", "Bags & Accessories"),
    ("BOX", "Storage"),
    ("CARD", "Stationery"),
    ("CANDLE", "Home & Decoration"),
    ("CHRISTMAS", "Seasonal"),
    ("HEART", "Gifts"),
    ("VINTAGE", "Collectibles"),
]
CATEGORY_NO_DESCRIPTION = "Uncategorized"
CATEGORY_NO_MATCH = "Other"

# Segment names produced by the scoring rules, in rule order.
SEGMENTS = [
    "Champions",
    "Loyal Customers",
    "Recent Customers",
    "Potential Loyalist",
    "At Risk",
    "Cant Lose Them",
    "Hibernating",
    "Needs Attention",
]


def category_of(description: Column, upper_description: Column | None = None) -> Column:
    """Category of a product description by the first matching keyword.

    ``upper_description``, when given, is the already upper-cased text, so a
    caller can compute it once in an earlier projection.
    """
    upper = F.upper(description) if upper_description is None else upper_description
    expr = None
    for keyword, category in CATEGORY_RULES:
        cond = upper.contains(keyword)
        expr = F.when(cond, category) if expr is None else expr.when(cond, category)
    return F.when(description.isNull(), CATEGORY_NO_DESCRIPTION).otherwise(
        expr.otherwise(CATEGORY_NO_MATCH)
    )


def segment_of(r: Column, f: Column, m: Column) -> Column:
    """Segment label of a recency/frequency/monetary score triple (1..5 each)."""
    return (
        F.when((r >= 4) & (f >= 4), "Champions")
        .when((r >= 3) & (f >= 3), "Loyal Customers")
        .when((r >= 4) & (f < 3), "Recent Customers")
        .when((r >= 3) & (m >= 3), "Potential Loyalist")
        .when((r < 3) & (f >= 4), "At Risk")
        .when((r < 2) & (f >= 3), "Cant Lose Them")
        .when((r < 3) & (f < 3) & (m < 3), "Hibernating")
        .otherwise("Needs Attention")
    )


def category_sql(description: str) -> str:
    """The category rule as a SQL expression, for engines that read SQL text."""
    parts = [f"WHEN upper({description}) LIKE '%{k}%' THEN '{v}'" for k, v in CATEGORY_RULES]
    return (
        f"CASE WHEN {description} IS NULL THEN '{CATEGORY_NO_DESCRIPTION}' "
        + " ".join(parts)
        + f" ELSE '{CATEGORY_NO_MATCH}' END"
    )


SEGMENT_SQL_TEMPLATE = """CASE
  WHEN {r} >= 4 AND {f} >= 4 THEN 'Champions'
  WHEN {r} >= 3 AND {f} >= 3 THEN 'Loyal Customers'
  WHEN {r} >= 4 AND {f} < 3 THEN 'Recent Customers'
  WHEN {r} >= 3 AND {m} >= 3 THEN 'Potential Loyalist'
  WHEN {r} < 3 AND {f} >= 4 THEN 'At Risk'
  WHEN {r} < 2 AND {f} >= 3 THEN 'Cant Lose Them'
  WHEN {r} < 3 AND {f} < 3 AND {m} < 3 THEN 'Hibernating'
  ELSE 'Needs Attention' END"""


def segment_sql(r: str, f: str, m: str) -> str:
    """The segment rule as a SQL expression."""
    return SEGMENT_SQL_TEMPLATE.format(r=r, f=f, m=m)
