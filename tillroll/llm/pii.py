"""Replace personal data in text by surrogates.

Addresses, phone numbers, card numbers, network addresses and titled personal
names are replaced by made-up ones of the same type. A surrogate comes from the
original's canonical form by a keyed permutation, so one person or number gets
the same surrogate in every document and every run with that key
(coreference), however it is written. It keeps the format: separators, digit
and letter positions, letter case, script, the gender that a title tells, and
whether a card number's check digit is right.

A name is known by a title before it. Its parts are then replaced wherever
they stand capitalised in the same text, with or without a title. After a
title that tells no gender, a first name has the gender that other titles in
the corpus give it. In scripts without capital letters, a name is replaced only
directly after its title.

A permutation cannot collide: no two originals of a type share a surrogate, and
none keeps its own value. A surrogate may happen to be spelled like another
original, which then has a surrogate of its own.

Only distinct entities are shuffled and permuted; texts without any are never
shuffled. Null and empty texts stay as they are. Repeated rows get the same
text. All other columns are kept, but for one named ``n_surrogates``, which is
replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.permute import UNCASED, permute, permute_text
from tillroll.llm.spans import once
from tillroll.session import materialize

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
IP = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)"
PHONE = r"(?<!\w)(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\w)|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\w)|(?<![\w-]|\d\.)(?:1[ .-])?\d{3}(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}(?![\w-]|\.\d)"
CARD = r"(?<!\w)(?:\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{13,19})(?!\w)"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
MALE_TITLE = r"Mr|Mister|Sir|Herrn?|Monsieur|M(?=\.)|Señor|Sr|Don|г-н|господин"
FEMALE_TITLE = r"Mrs|Ms|Miss|Madam|Lady|Dame|Frau|Fräulein|Madame|Mme|Mademoiselle|Mlle|Señora|Sra|Señorita|Srta|Doña|Dra|г-жа|госпожа"
OTHER_TITLE = r"Mx|Dr|Doctor|Prof|Professor|Rev|Reverend|Doktor|Docteur|Professeur|Profesor|[Дд]-р|[Дд]октор|[Пп]рофессор"
#: Titles in capitals need a full stop: "MR. SMITH" is a name, "MR IMAGING" is none.
MALE_TITLE, FEMALE_TITLE, OTHER_TITLE = (
    rf"{titles}|(?:{titles.upper()})(?=\.)" for titles in (MALE_TITLE, FEMALE_TITLE, OTHER_TITLE)
)
TITLE = rf"(?:{MALE_TITLE}|{FEMALE_TITLE}|{OTHER_TITLE})(?![\p{{L}}-])"
TITLES = rf"(?:{TITLE}\.? ){{1,4}}"
#: A capitalised word of two letters or more, without the ending 's.
WORD = r"\p{Lu}(?:\p{L}++|(?=['’]\p{L}{2}))(?:['’-](?!s(?!\p{L}))\p{L}++){0,3}"
#: A word in a script without capitals; Chinese and Korean names have four characters at most.
UNCASED_WORD = "(?:" + "|".join(rf"\p{{Is{s}}}{{1,{4 if s in ('Han', 'Hangul') else 20}}}" for s in UNCASED) + ")"
#: The first look ahead, at letters that titles begin with, spares most places the list of titles.
NAME = rf"(?=[\p{{Lu}}гдп])(?<![\p{{L}}-]){TITLES}(?:(?!{TITLE}){WORD}(?: (?!{TITLE}){WORD})?|{UNCASED_WORD}(?: {UNCASED_WORD})?)"
ANY = "|".join((EMAIL, IP, PHONE, CARD, SOCIAL, NAME))
#: The same and every capitalised word, for texts in which names are known.
ANY_OR_WORD = rf"{ANY}|(?<![\p{{L}}\p{{N}}_]){WORD}(?![\w.%+-]*+@)"

#: Endings of made-up names by script. None ends in another one, so names of different kinds differ.
ENDINGS = {
    "Latin": {"male": "n", "female": "na", "surname": "rt"},
    "Cyrillic": {"male": "н", "female": "на", "surname": "рт"},
    "Greek": {"male": "ης", "female": "α", "surname": "ος"},
}


def _kind(hit: Column) -> Column:
    return (
        F.when(hit.contains("@"), "email")
        .when(hit.rlike(r"^\d+\.\d+\.\d+\.\d+$"), "ip")
        .when(hit.rlike(r"^\p{L}"), "name")
        .when(hit.rlike(f"^(?:{CARD})$"), "card")
        .otherwise("digits")
    )


def _units(hit: Column) -> Column:
    """The parts of a written entity that get a surrogate each, as (kind, canonical form).

    The kind of a first name is its gender, or "given" if no title tells it.
    """
    unit = lambda kind, value: F.struct(F.lit(kind).alias("kind") if isinstance(kind, str) else kind.alias("kind"), value.alias("value"))
    words = F.split(F.regexp_replace(hit, f"^{TITLES}", ""), " ")
    told = lambda titles: hit.rlike(rf"^(?:{TITLE}\.? )*(?:{titles})\.? ")
    gender = F.when(told(FEMALE_TITLE), "female").when(told(MALE_TITLE), "male").otherwise("given")
    low = F.lower(hit)
    return (
        F.when(_kind(hit) == "name", F.when(
            F.size(words) > 1, F.array(unit(gender, F.lower(words[0])), unit("surname", F.lower(words[1])))
        ).otherwise(F.array(unit("surname", F.lower(words[0])))))
        .when(_kind(hit) == "email", F.array(unit("email", low)))
        .when(_kind(hit) == "ip", F.array(unit("ip", low)))
        .otherwise(F.array(unit(_kind(hit), F.regexp_replace(hit, r"\D", ""))))
    )


def _luhn(digits: Column) -> Column:
    """Sum of a card number's digits, every second from the right doubled; a multiple of 10 if valid."""
    each = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    doubled = F.transform(
        each, lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(F.pmod(c.cast("int") * 2 - 1, F.lit(9)) + F.when(c == "0", -8).otherwise(1))
    )
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + x)


def surrogate(kind: Column, value: Column, key: str) -> Column:
    """The surrogate of a canonical form; different values of a kind have different ones."""
    is_name = ~kind.isin("email", "ip", "card", "digits")
    ending = F.coalesce(*(
        F.when(is_name & value.rlike(rf"\p{{Is{script}}}"), F.coalesce(*(F.when(kind == k, e) for k, e in endings.items())))
        for script, endings in ENDINGS.items()
    ))
    # names without an ending to tell kinds apart share one permutation
    keyed = F.concat_ws("|", F.lit(key), F.when(is_name & ending.isNull(), "name").otherwise(kind))
    octets = F.split(value, r"\.").try_cast("array<int>")
    ip = F.array_join(permute(octets, F.transform(octets, lambda _: F.lit(256)), keyed).cast("array<string>"), ".")
    # the check digit of a card is added later; at the end of a word, one Greek letter has another form
    stem = F.when(kind == "card", F.substring(value, F.lit(1), F.length(value) - 1)).otherwise(F.translate(value, "ς", "σ"))
    # a valid number stays valid and an invalid one invalid
    check = lambda new: F.pmod(_luhn(value) - _luhn(F.concat(new, F.lit("0"))), F.lit(10)).cast("string")
    # a reserved domain, so that no surrogate is a working address
    rest = lambda new: F.when(kind == "card", check(new)).when(kind == "email", ".example.com").otherwise(F.coalesce(ending, F.lit("")))
    return F.when(kind == "ip", ip).otherwise(once(permute_text(stem, keyed), lambda new: F.concat(new, rest(new))))


def _written(hit: Column, parts: Column) -> Column:
    """Surrogates of an entity's units, written as the entity was."""
    joined = F.element_at(parts, 1)
    digits = F.aggregate(
        F.filter(F.split(hit, ""), lambda c: c != ""),
        F.struct(F.lit("").alias("out"), F.lit(1).alias("i")),
        lambda acc, c: F.when(
            c.rlike("[0-9]"),
            F.struct(F.concat(acc["out"], F.substring(joined, acc["i"], F.lit(1))).alias("out"), (acc["i"] + 1).alias("i")),
        ).otherwise(F.struct(F.concat(acc["out"], c).alias("out"), acc["i"].alias("i"))),
        lambda acc: acc["out"],
    )
    # parts of a double name begin with a capital each
    apart = F.initcap(F.regexp_replace(F.array_join(parts, " "), "(['’-])", "$1 "))
    name = F.concat(F.regexp_extract(hit, f"^{TITLES}", 0), F.regexp_replace(apart, "(['’-]) ", "$1"))
    out = F.when(_kind(hit).isin("email", "ip"), joined).when(_kind(hit) == "name", name).otherwise(digits)
    return F.when((F.upper(hit) == hit) & (F.lower(hit) != hit), F.upper(out)).otherwise(out)


def _entities(whole: Column) -> Column:
    """Everything that ``_pattern`` finds in a text, as (hit, part).

    ``part`` is the kind of name that a word without a title is part of, null
    for a word that is none, and empty for all other entities.
    """

    def name_parts(hits: Column) -> Column:
        titled = F.filter(hits, lambda h: h.rlike(f"^{TITLES}"))
        parts = F.transform(titled, lambda h: F.transform(_units(h), lambda u: F.concat_ws("|", u["kind"], u["value"])))
        return F.array_distinct(F.flatten(parts))

    def judge(hits: Column, names: Column) -> Column:
        part = lambda h: F.coalesce(*(
            F.when(F.array_contains(names, F.concat(F.lit(f"{kind}|"), F.lower(h))), kind) for kind in ("surname", "female", "male", "given")
        ))
        return F.transform(hits, lambda h: F.struct(h.alias("hit"), F.when(h.rlike(f"^{WORD}$"), part(h)).otherwise("").alias("part")))

    found = F.regexp_extract_all(whole, _pattern(whole), F.lit(0))
    return once(found, lambda hits: once(name_parts(hits), lambda names: judge(hits, names)))


def _pattern(whole: Column) -> Column:
    return F.when(whole.rlike(NAME), ANY_OR_WORD).otherwise(ANY)


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """All rows with personal data in ``text`` replaced, and ``n_surrogates``, the number of replacements."""
    whole = F.col(text)
    likely = whole.contains("@") | whole.rlike(r"\d[\d.() -]{6}") | whole.rlike(NAME)
    hits = F.when(likely, _entities(whole))
    rows = docs.select(F.struct("*").alias("row"), whole.alias("whole"), hits.alias("hits"))
    personal = F.coalesce(F.exists("hits", lambda h: h["part"].isNotNull()), F.lit(False))
    plain = rows.where(~personal)
    found = rows.where(personal).withColumn("key", F.xxhash64("whole"))

    # equal texts have equal entities, so copies of a text are looked up once
    each = found.select("key", F.explode(F.filter("hits", lambda h: h["part"].isNotNull())).alias("hit"))
    entities = materialize(each.select("key", "hit.hit", "hit.part").distinct(), "pii-entities")
    word = F.array(F.struct(F.col("part").alias("kind"), F.lower("hit").alias("value")))
    units = F.when(F.col("part") == "", _units(F.col("hit"))).otherwise(word)
    written = entities.select("hit", "part").distinct().select("hit", "part", F.posexplode(units).alias("at", "unit"))
    written = written.select("hit", "part", "at", "unit.kind", "unit.value")
    genders = written.where(F.col("kind").isin("male", "female")).groupBy("value").agg(F.min("kind").alias("gender"))
    given = written.where("kind = 'given'").join(genders, "value", "left").withColumn("kind", F.coalesce("gender", F.lit("male")))
    written = written.where("kind <> 'given'").unionByName(given.drop("gender"))
    lookup = (
        written.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), key))
        .groupBy("hit", "part")
        .agg(F.array_sort(F.collect_list(F.struct("at", "surrogate"))).alias("parts"))
        .select("hit", "part", _written(F.col("hit"), F.transform("parts", lambda p: p["surrogate"])).alias("surrogate"))
    )
    known = (
        entities.join(lookup, ["hit", "part"]).groupBy("key")
        .agg(F.map_from_entries(F.collect_list(F.struct("hit", "surrogate"))).alias("known"))
    )
    pieces = F.zip_with(
        F.split(F.col("whole"), _pattern(F.col("whole")), -1), F.col("hits"),
        lambda gap, hit: F.concat(gap, F.coalesce(F.when(hit["part"].isNotNull(), F.col("known")[hit["hit"]]), hit["hit"], F.lit(""))),
    )
    count = F.size(F.filter("hits", lambda h: h["part"].isNotNull()))
    changed = found.join(known, "key").select("row", F.array_join(pieces, "").alias("whole"), count.alias("n"))
    both = plain.select("row", "whole", F.lit(0).alias("n")).unionByName(changed)
    return both.select(
        *(F.col("whole").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns if c != "n_surrogates"),
        F.col("n").alias("n_surrogates"),
    )
