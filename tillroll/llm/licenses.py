"""Detect software and content licences named in text by ordered signature rules.

A rule is a regular expression over the text's words (lower case, joined by
single spaces), gated by keywords of which one must occur before the expression
is tried. Rules come in tiers: an identifier tag is stronger than a sentence that
grants a licence, which is stronger than a bare mention. Where one detection
lies inside another of the same or a stronger tier, only the outer one counts,
so "GNU Lesser General Public License" is not also reported as another GNU
licence.

Everything happens within the row. Texts without any gate word, nearly all of
them, cost one search. Null and empty texts have no words and no
licences; repeated rows and ties give the same result every time.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.spans import SPAN

#: A word: digits, letters a-z (any case) and everything beyond ASCII.
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: What stands between two words.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases that are counted wherever they stand, whatever the rules decide.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: label: (keywords of which every way to name the licence contains one, how it is named, as an expression over words)
LICENCES = {
    "0bsd": ("bsd", r"(?:zero clause bsd|0 ?bsd|bsd zero clause)"),
    "afl-3.0": ("academic free", r"academic free licen[cs]e(?: v(?:ersion)? ?3(?: 0)?)?"),
    "agpl-3.0": ("affero", r"(?:gnu )?affero general public licen[cs]e(?: (?:version|v) ?3(?: 0)?)?"),
    "apache-1.1": ("apache", r"apache (?:software )?licen[cs]e (?:version |v)?1 1"),
    "apache-2.0": ("apache", r"apache (?:(?:software )?licen[cs]e (?:version |v)?2(?: 0)?|(?:version |v)?2 0(?: licen[cs]e)?)"),
    "apsl-2.0": ("apple public", r"apple public source licen[cs]e(?: (?:version )?2 0)?"),
    "artistic-2.0": ("artistic", r"(?:(?:under the|perl|clarified) artistic licen[cs]e|artistic licen[cs]e (?:version )?2 0)"),
    "beerware": ("beer", r"beer ?ware licen[cs]e"),
    "bsd-2-clause": ("bsd", r"(?:(?:simplified bsd|freebsd) licen[cs]e|(?:bsd 2 clause|2 clause bsd|two clause bsd)(?: licen[cs]e)?)"),
    "bsd-3-clause": ("bsd", r"(?:(?:new bsd|modified bsd|revised bsd) licen[cs]e|(?:bsd 3 clause|3 clause bsd|three clause bsd)(?: licen[cs]e)?)"),
    "bsd-4-clause": ("bsd", r"(?:original bsd licen[cs]e|(?:bsd 4 clause|4 clause bsd)(?: licen[cs]e)?)"),
    "bsd": ("bsd", r"bsd (?:style )?licen[cs]e"),
    "bsl-1.0": ("boost", r"boost software licen[cs]e(?: (?:version )?1 0)?"),
    "busl-1.1": ("business source", r"business source licen[cs]e(?: (?:version )?1 1)?"),
    "cc0-1.0": ("cc0", r"(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    "cc-by-2.0": ("cc by|cc attribution|creative commons", r"(?:cc|creative commons) (?:by|attribution) 2 0"),
    "cc-by-3.0": ("cc by|cc attribution|creative commons", r"(?:cc|creative commons) (?:by|attribution) 3 0"),
    "cc-by-4.0": ("cc by|creative commons", r"(?:cc by|creative commons attribution)(?: 4 0)?(?: international)?"),
    "cc-by-sa-3.0": ("cc by sa|creative commons", r"(?:cc by sa|creative commons attribution share ?alike) 3 0"),
    "cc-by-sa-4.0": ("cc by sa", r"(?:cc by sa)(?: 4 0)?(?: international)?"),
    "cc-by-nc-4.0": ("cc by nc", r"(?:cc by nc)(?: 4 0)?(?: international)?"),
    "cc-by-nd-4.0": ("cc by nd", r"(?:cc by nd)(?: 4 0)?(?: international)?"),
    "cc-by-nc-sa-4.0": ("cc by nc sa", r"(?:cc by nc sa)(?: 4 0)?(?: international)?"),
    "cc-by-nc-nd-4.0": ("cc by nc nd", r"(?:cc by nc nd)(?: 4 0)?(?: international)?"),
    "cc-by-sa": ("creative commons", r"creative commons attribution share ?alike(?: 4 0)?(?: international)?"),
    "cc-by-nc": ("creative commons", r"creative commons attribution non ?commercial(?: 4 0)?(?: international)?"),
    "cddl-1.0": ("common development", r"common development and distribution licen[cs]e(?: (?:version )?1 [01])?"),
    "cecill-2.1": ("cecill", r"cecill(?: [bc])?(?: free software)?(?: licen[cs]e)?(?: (?:version )?2(?: [01])?)?"),
    "cpal-1.0": ("common public attribution", r"common public attribution licen[cs]e"),
    "cpl-1.0": ("common public", r"common public licen[cs]e(?: (?:version )?1 0)?"),
    "ecl-2.0": ("educational", r"educational community licen[cs]e(?: (?:version )?2 0)?"),
    "elastic-2.0": ("elastic", r"elastic licen[cs]e(?: 2 0)?"),
    "epl-1.0": ("eclipse", r"eclipse public licen[cs]e (?:version |v)?1 0"),
    "epl-2.0": ("eclipse", r"eclipse public licen[cs]e(?: (?:version |v)?2 0)?"),
    "eupl-1.2": ("european union", r"european union public licen[cs]e(?: (?:version |v)?1 [12])?"),
    "gfdl-1.3": ("free documentation", r"(?:gnu )?free documentation licen[cs]e(?: version 1 [123])?"),
    "gpl-1.0": ("general public", r"(?:gnu )?general public licen[cs]e (?:version |v)?1(?: 0)?"),
    "gpl-2.0": ("general public", r"(?:gnu )?general public licen[cs]e (?:version |v)?2(?: 0)?"),
    "gpl-3.0": ("general public", r"(?:gnu )?general public licen[cs]e (?:version |v)?3(?: 0)?"),
    "gpl-2.0-short": ("gpl", r"(?:gnu )?gpl ?v?2(?: 0)?"),
    "gpl-3.0-short": ("gpl", r"(?:gnu )?gpl ?v?3(?: 0)?"),
    "gpl": ("gnu gpl", r"gnu gpl"),
    "lgpl": ("lgpl", r"(?:gnu )?lgpl"),
    "lgpl-2.1-short": ("lgpl", r"(?:gnu )?lgpl ?v?2 1"),
    "lgpl-3.0-short": ("lgpl", r"(?:gnu )?lgpl ?v?3(?: 0)?"),
    "agpl-3.0-short": ("agpl", r"(?:gnu )?agpl ?v?3(?: 0)?"),
    "mpl-1.1-short": ("mpl 1|mpl v1", r"mpl v?1 1"),
    "mpl-2.0-short": ("mpl 2|mpl v2", r"mpl v?2 0"),
    "isc": ("isc", r"isc licen[cs]e"),
    "json": ("json", r"json licen[cs]e"),
    "lgpl-2.1": ("lesser", r"(?:gnu )?lesser general public licen[cs]e (?:version |v)?2 1"),
    "lgpl-3.0": ("lesser", r"(?:gnu )?lesser general public licen[cs]e(?: (?:version |v)?3(?: 0)?)?"),
    "lgpl-2.0": ("library general", r"(?:gnu )?library general public licen[cs]e(?: (?:version |v)?2(?: 0)?)?"),
    "lppl-1.3c": ("latex", r"latex project public licen[cs]e(?: (?:version )?1 3[ac]?)?"),
    "mit": ("mit|expat|x11", r"(?:mit|expat|x11) licen[cs]e"),
    "mit-0": ("mit no attribution|mit 0", r"mit (?:no attribution|0)(?: licen[cs]e)?"),
    "mpl-1.1": ("mozilla", r"mozilla public licen[cs]e (?:version |v)?1 [01]"),
    "mpl-2.0": ("mozilla", r"mozilla public licen[cs]e(?: (?:version |v)?2 0)?"),
    "ms-pl": ("microsoft", r"microsoft public licen[cs]e"),
    "ms-rl": ("microsoft", r"microsoft reciprocal licen[cs]e"),
    "ncsa": ("ncsa", r"(?:university of illinois )?ncsa(?: open source)? licen[cs]e"),
    "odbl-1.0": ("database", r"open (?:data commons )?(?:open )?database licen[cs]e(?: 1 0)?"),
    "odc-by-1.0": ("data commons", r"open data commons attribution licen[cs]e"),
    "ofl-1.1": ("font", r"(?:sil )?open font licen[cs]e(?: (?:version )?1 1)?"),
    "openssl": ("openssl", r"openssl licen[cs]e"),
    "osl-3.0": ("open software", r"open software licen[cs]e(?: (?:version |v)?3 0)?"),
    "php-3.01": ("php", r"php licen[cs]e(?: (?:version )?3 0 ?1)?"),
    "postgresql": ("postgresql", r"postgresql licen[cs]e"),
    "psf-2.0": ("python", r"python software foundation licen[cs]e(?: (?:version )?2)?"),
    "public-domain": ("public domain", r"(?:in|into|to) the public domain"),
    "python-2.0": ("python", r"python licen[cs]e(?: 2 0)?"),
    "ruby": ("ruby", r"ruby licen[cs]e"),
    "sspl-1.0": ("server side", r"server side public licen[cs]e(?: (?:version )?1)?"),
    "unicode": ("unicode", r"unicode (?:data files and software )?licen[cs]e"),
    "unlicense": ("unlicen", r"(?:the )?unlicen[cs]e"),
    "upl-1.0": ("universal permissive", r"universal permissive licen[cs]e(?: 1 0)?"),
    "vim": ("vim", r"vim licen[cs]e"),
    "w3c": ("w3c", r"w3c (?:software )?(?:notice and )?licen[cs]e"),
    "wtfpl": ("want to public", r"do what the \w+ you want to public licen[cs]e"),
    "zlib": ("zlib", r"(?:zlib|zlib libpng) licen[cs]e"),
    "zpl-2.1": ("zope", r"zope public licen[cs]e(?: (?:version )?2 [01])?"),
}

#: Licences that are always called by their name and the word "licence".
PLAIN_NAMES = {
    "aal": "attribution assurance",
    "apl-1.0": "adaptive public",
    "bittorrent-1.1": "bittorrent open source",
    "bzip2": "bzip2",
    "catosl-1.1": "computer associates trusted open source",
    "cua-opl-1.0": "cua office public",
    "curl": "curl",
    "efl-2.0": "eiffel forum",
    "entessa": "entessa public",
    "eudatagrid": "eu datagrid software",
    "fair": "fair source",
    "frameworx-1.0": "frameworx open",
    "ftl": "freetype project",
    "gnuplot": "gnuplot",
    "hippocratic-2.1": "hippocratic",
    "icu": "icu",
    "ijg": "independent jpeg group",
    "imagemagick": "imagemagick",
    "info-zip": "info zip",
    "intel": "intel open source",
    "ipa": "ipa font",
    "ipl-1.0": "ibm public",
    "libpng": "png reference library",
    "libtiff": "libtiff",
    "lpl-1.02": "lucent public",
    "mulanpsl-2.0": "mulan permissive software",
    "multics": "multics",
    "nasa-1.3": "nasa open source",
    "naumen": "naumen public",
    "ngpl": "nethack general public",
    "nokia": "nokia open source",
    "npl-1.1": "netscape public",
    "nposl-3.0": "non profit open software",
    "ntp": "ntp",
    "oclc-2.0": "oclc research public",
    "ogtsl": "open group test suite",
    "oldap-2.8": "openldap public",
    "parity-7.0": "parity public",
    "polyform-noncommercial-1.0": "polyform noncommercial",
    "prosperity-3.0": "prosperity public",
    "qpl-1.0": "q public",
    "rpl-1.5": "reciprocal public",
    "rpsl-1.0": "realnetworks public source",
    "rscpl": "ricoh source code public",
    "sgi-b-2.0": "sgi free software",
    "simpl-2.0": "simple public",
    "sissl": "sun industry standards source",
    "sleepycat": "sleepycat",
    "spl-1.0": "sun public",
    "tcl": "tcl tk",
    "vsl-1.0": "vovida software",
    "watcom-1.0": "sybase open watcom public",
    "xnet": "x net",
    "ypl-1.1": "yahoo public",
    "zend-2.0": "zend engine",
}
LICENCES |= {label: (name, f"{name} licen[cs]e") for label, name in PLAIN_NAMES.items()}

#: label: (keyword, words with which the licence's own text or its usual notice begins)
OPENINGS = {
    "mit": ("hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    "bsl-1.0": ("hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    "isc": ("hereby granted", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    "bsd": ("binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    "zlib": ("held liable", "in no event will the authors be held liable for any damages arising from the use of this software permission is granted to anyone"),
    "unlicense": ("free and unencumbered", "this is free and unencumbered software released into the public domain"),
    "wtfpl": ("verbatim or modified", "everyone is permitted to copy and distribute verbatim or modified copies of this licen[cs]e document"),
    "gpl": ("is free software", "(?:program|library|file|software) is free software you can redistribute it and or modify it under the terms of the gnu"),
}

#: (wrapping of a licence's name, confidence), strongest tier first
TIERS = [
    (r"spdx licen[cs]e identifier {}", 1.0),
    (
        r"(?:licen[cs]ed|released|distributed|available|published|provided|covered|redistribute it)"
        r"(?: \w+)? (?:under|by) (?:the )?(?:terms of (?:the )?)?(?:conditions of (?:the )?)?{}",
        0.9,
    ),
    (r"{}", 0.6),
]


def shortest_names(name: str) -> list[str]:
    """All ways to write an expression's alternatives without its optional groups."""
    while (shorter := re.sub(r"\(\?:[^()]*\)\?", "", name)) != name:
        name = shorter
    group = re.search(r"\(\?:([^()]*)\)", name)
    if not group:
        return [name]
    return [way for part in group[1].split("|") for way in shortest_names(name[: group.start()] + part + name[group.end() :])]


def gates() -> list[str]:
    """Words of which every named licence has one: "licen", or a keyword of those that can be named without it."""
    found = {"licen", *(keyword for keyword, _ in OPENINGS.values())}
    for keywords, name in LICENCES.values():
        if any("licen" not in way for way in shortest_names(name)):
            found.update(keywords.split("|"))
    return sorted(g for g in found if not any(other in g for other in found - {g}))


def rules() -> list[tuple[str, int, str, str]]:
    """Every rule as (label, tier, keywords, expression); identifier tags also match the label itself."""
    out = []
    for tier, (frame, _) in enumerate(TIERS):
        for label, (keywords, name) in LICENCES.items():
            tag = label.replace("-short", "")
            words = tag.replace("-", " ").replace(".", " ")
            if tier == 0:
                keywords, name = "spdx", f"(?:{name}|{words}(?: only| or later)?)"
            out.append((tag, tier, keywords, rf"(?<![^ ]){frame.format(name)}(?![^ ])"))
    # a licence's own words are as good as a statement that it applies
    out += [(label, 1, keyword, rf"(?<![^ ]){words}(?![^ ])") for label, (keyword, words) in OPENINGS.items()]
    return out


def match_spans(text: Column, pattern: Column) -> Column:
    """All leftmost non-overlapping matches as an array of (start, end, hit), in code points, end exclusive.

    The pattern must not match the empty string. Splitting a text at a
    pattern gives the gaps between its matches, and the running length of
    gaps and matches gives every position.
    """
    gaps = F.split(text, pattern, -1)
    hits = F.regexp_extract_all(text, pattern, F.lit(0))

    def place(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("hit"))
        return F.when(
            pair["hit"].isNotNull(), F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))
        ).otherwise(acc)

    pairs = F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    return F.aggregate(pairs, empty, place, lambda acc: acc["spans"])


def _detections(words: Column) -> Column:
    """All rules' matches in space-joined words as a sorted array of (start, last, tier, label); last is minus the end."""
    table = F.array(
        *(
            F.struct(
                F.lit(label).alias("label"), F.lit(tier).alias("tier"), F.lit(rule).alias("rule"),
                F.array(*map(F.lit, keywords.split("|"))).alias("keywords"),
            )
            for label, tier, keywords, rule in rules()
        )
    )
    tried = F.filter(table, lambda r: F.exists(r["keywords"], lambda k: words.contains(k)))
    found = F.transform(
        tried,
        lambda r: F.transform(
            match_spans(words, r["rule"]),
            lambda s: F.struct(
                s["start"].alias("start"), (-s["end"]).alias("last"), r["tier"].alias("tier"), r["label"].alias("label")
            ),
        ),
    )
    return F.array_sort(F.flatten(found))


def _outermost(detections: Column) -> Column:
    """Detections that no other of the same or a stronger tier contains.

    In order of start and falling end, a detection is contained if an earlier
    one reaches as far; one running end for each tier decides that.
    """
    tiers = range(len(TIERS))

    def step(acc: Column, d: Column) -> Column:
        end = -d["last"]
        reach = F.greatest(*(F.when(d["tier"] >= t, acc[f"end{t}"]).otherwise(-1) for t in tiers))
        kept = F.when(reach >= end, acc["kept"]).otherwise(F.concat(acc["kept"], F.array(d)))
        ends = (
            F.when(d["tier"] == t, F.greatest(acc[f"end{t}"], end)).otherwise(acc[f"end{t}"]).alias(f"end{t}")
            for t in tiers
        )
        return F.struct(kept.alias("kept"), *ends)

    none = F.array().cast("array<struct<start:int,last:int,tier:int,label:string>>")
    start = F.struct(none.alias("kept"), *(F.lit(-1).alias(f"end{t}") for t in tiers))
    return F.aggregate(detections, start, step, lambda acc: acc["kept"])


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word count, places of the counted phrases, labels and confidence to every row.

    New columns: ``n_words``, ``phrase_words`` (word index of each phrase's
    start), ``phrase_labels`` and ``license_labels`` (sorted, distinct; the
    second holds the phrases' and the rules' labels) and ``license_score``.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    gate = whole.rlike("(?i)" + "|".join(g.replace(" ", GAP) for g in gates()))
    words = F.array_join(F.regexp_extract_all(F.translate(whole, UPPER, LOWER), F.lit(WORD), F.lit(0)), " ")
    phrase = r"(?<![^ ])(?:" + "|".join(PHRASES) + r")(?![^ ])"
    before = lambda s: F.substring(F.col("_words"), 1, s["start"])
    index = lambda s: F.length(before(s)) - F.length(F.replace(before(s), F.lit(" "), F.lit("")))
    names = F.create_map(*(F.lit(x) for pair in PHRASES.items() for x in pair))
    strings = F.array().cast("array<string>")
    confidence = F.array(*(F.lit(c) for _, c in TIERS))
    open_text = F.col("_words").isNotNull()
    return (
        docs.withColumn("n_words", F.regexp_count(whole, F.lit(ANY_CASE_WORD)).cast("long"))
        .withColumn("_words", F.when(gate, words))
        .withColumn("_places", F.when(open_text, match_spans(F.col("_words"), F.lit(phrase))))
        .withColumn("_found", F.when(open_text, _outermost(_detections(F.col("_words")))))
        .withColumn("phrase_words", F.coalesce(F.transform("_places", index), F.array().cast("array<int>")))
        .withColumn(
            "phrase_labels",
            F.coalesce(F.array_sort(F.array_distinct(F.transform("_places", lambda s: names[s["hit"]]))), strings),
        )
        .withColumn(
            "license_labels",
            F.array_sort(
                F.array_union("phrase_labels", F.coalesce(F.transform("_found", lambda d: d["label"]), strings))
            ),
        )
        .withColumn(
            "license_score",
            F.coalesce(
                F.greatest(
                    F.array_max(F.transform("_found", lambda d: confidence[d["tier"]])),
                    F.when(F.size("_places") > 0, F.lit(TIERS[-1][1])),
                ),
                F.lit(0.0),
            ),
        )
        .drop("_words", "_places", "_found")
    )
