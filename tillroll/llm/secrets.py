"""Find credentials in text, and link parts that only together make one.

Three kinds of spans are strong enough to stand alone: assignments such as
``token = "..."`` (``assign``), cloud access identifiers (``access``) and long
hexadecimal strings (``hex``). Weaker parts (user or client identifiers,
unlabelled random-looking strings, service addresses) prove nothing alone.
They are reported only where complementary parts stand within ``SCOPE``
characters of each other: a random-looking string near an identifier, an
identifier near a secret, an address near both.

All work is done in built-in functions within the row. Parts are sorted by
position and joined by sweeps in both directions that carry the nearest part
of each type, so a text with many parts costs little more than sorting them.

Null texts count as empty. Repeated rows and ties give the same result each
time; other columns of the input are left as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.spans import match_spans, no_spans, replace_spans, sweep

ASSIGN = (
    r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
IDENTIFIER = r"(?i:\b(?:client_?id|user_?name|user|login|account_?id|access_?key_?id)\b)[\"']?\x20*[:=]\x20*[\"']?[\w.@-]{3,}"
ENDPOINT = r"(?i:https?|jdbc:\w+|postgres(?:ql)?|mysql|amqps?|redis|mongodb)://[^\s\"'<>]+"
RANDOM = r"(?<![\w+/=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9a-z+/_=-]*[A-Z])(?=[0-9A-Z+/_=-]*[a-z])[A-Za-z0-9+/_=-]{20,}"

#: Kinds in the order in which spans with one start are listed.
KINDS = ["assign", "access", "hex", "identifier", "endpoint", "linked"]
#: Distance in characters within which parts of one credential stand.
SCOPE = 300
FOUND = "struct<start:int,kind:int,end:int>"
#: A part with whether an identifier and a secret stand near it.
NEAR = "struct<start:int,kind:int,end:int,by_id:boolean,by_secret:boolean>"


def _of_kind(spans: Column, kind: str) -> Column:
    number = KINDS.index(kind)
    return F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end"))
    )


def strong_spans(text: Column) -> Column:
    """Spans that count on their own, as an array of (start, kind, end).

    An assignment counts if its value has 8 characters or more. Too short
    ones are dropped after matching, so they still hide what they overlap.
    """
    assign = F.when(
        text.rlike(r"(?i:passw|secret|token|api_?key)"),
        F.filter(
            match_spans(text, F.lit(ASSIGN)), lambda s: F.length(F.regexp_extract(s["hit"], ASSIGN, 2)) >= 8
        ),
    ).otherwise(no_spans())
    access = F.when(text.contains("AKIA"), match_spans(text, F.lit(ACCESS))).otherwise(no_spans())
    hexes = F.when(text.rlike(HEX), match_spans(text, F.lit(HEX))).otherwise(no_spans())
    return F.array_sort(F.concat(_of_kind(assign, "assign"), _of_kind(access, "access"), _of_kind(hexes, "hex")))


def linked_spans(text: Column, strong: Column, scope: int = SCOPE) -> Column:
    """Weak parts near complementary parts, as an array of (start, kind, end).

    Parts stand in order of their starts. Weak ones that overlap a strong one
    are left out, then each gets what stands near it on either side.
    """
    number = {k: KINDS.index(k) for k in KINDS}
    far = F.lit(2**30)
    is_strong = lambda p: p["kind"] <= number["hex"]
    is_id = lambda p: p["kind"].isin(number["access"], number["identifier"])
    is_secret = lambda p: p["kind"].isin(number["assign"], number["hex"], number["linked"])

    def only(condition: Column, row: Column, kind: str) -> Column:
        return F.when(condition, F.array(row)).otherwise(F.array().cast(f"array<{kind}>"))

    def clear_of_next(next_start: Column, p: Column) -> tuple[Column, Column]:
        clear = is_strong(p) | (next_start >= p["end"])
        return F.when(is_strong(p), p["start"]).otherwise(next_start), only(clear, p, FOUND)

    def from_left(acc: Column, p: Column) -> tuple[Column, Column]:
        clear = is_strong(p) | (acc["reach"] <= p["start"])
        following = F.struct(
            F.when(is_strong(p), F.greatest(acc["reach"], p["end"])).otherwise(acc["reach"]).alias("reach"),
            F.when(clear & is_id(p), F.greatest(acc["id"], p["end"])).otherwise(acc["id"]).alias("id"),
            F.when(clear & is_secret(p), F.greatest(acc["secret"], p["end"])).otherwise(acc["secret"]).alias("secret"),
        )
        row = F.struct(
            p["start"].alias("start"), p["kind"].alias("kind"), p["end"].alias("end"),
            (p["start"] - acc["id"] <= scope).alias("by_id"), (p["start"] - acc["secret"] <= scope).alias("by_secret"),
        )
        return following, only(clear, row, NEAR)

    def from_right(acc: Column, p: Column) -> tuple[Column, Column]:
        following = F.struct(
            F.when(is_id(p), p["start"]).otherwise(acc["id"]).alias("id"),
            F.when(is_secret(p), p["start"]).otherwise(acc["secret"]).alias("secret"),
        )
        by_id = p["by_id"] | (acc["id"] - p["end"] <= scope)
        by_secret = p["by_secret"] | (acc["secret"] - p["end"] <= scope)
        complete = (
            F.when(p["kind"] == number["linked"], by_id)
            .when(p["kind"] == number["identifier"], by_secret)
            .when(p["kind"] == number["endpoint"], by_id & by_secret)
        )
        return following, only(complete, F.struct(p["start"], p["kind"], p["end"]).cast(FOUND), FOUND)

    weak = F.concat(
        _of_kind(match_spans(text, F.lit(IDENTIFIER)), "identifier"),
        _of_kind(match_spans(text, F.lit(ENDPOINT)), "endpoint"),
        _of_kind(match_spans(text, F.lit(RANDOM)), "linked"),
    )
    backwards = F.reverse(F.array_sort(F.concat(strong, weak)))
    parts = F.reverse(sweep(backwards, far, clear_of_next, FOUND))
    left = F.struct(F.lit(0).alias("reach"), (-far).alias("id"), (-far).alias("secret"))
    right = F.struct(far.alias("id"), far.alias("secret"))
    return sweep(F.reverse(sweep(parts, left, from_left, NEAR)), right, from_right, FOUND)


def find_secrets(docs: DataFrame, text: str = "text", scope: int = SCOPE) -> DataFrame:
    """Add ``strong_spans`` and ``secret_spans`` (strong and linked), both sorted arrays of (start, kind, end).

    Kinds are positions in ``KINDS``. Both columns replace any of that name.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumn("strong_spans", strong_spans(whole))
    has_identifier = whole.contains("AKIA") | whole.rlike(IDENTIFIER)
    linked = F.when(has_identifier, linked_spans(whole, F.col("strong_spans"), scope)).otherwise(
        F.array().cast(f"array<{FOUND}>")
    )
    return found.withColumn("secret_spans", F.array_sort(F.concat("strong_spans", linked)))


def redact_secrets(docs: DataFrame, text: str = "text", mask: str = "<secret>", scope: int = SCOPE) -> DataFrame:
    """Replace every found span in ``text`` by ``mask``; rows and columns stay as they are."""
    found = find_secrets(docs.select(F.struct("*").alias("row"), F.col(text).alias("text")), scope=scope)
    clean = F.when(
        F.size("secret_spans") > 0, replace_spans(F.col("text"), F.col("secret_spans"), mask)
    ).otherwise(F.col("text"))
    return found.select(*(clean.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns))


def listed(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ","
    )
