"""Credentials, licences, personal data and quality rules on small texts."""

from __future__ import annotations

import collections
import hashlib
import re

from pyspark.sql import functions as F

from tillroll.llm import licenses, pii, repetition, secrets

# all credentials and personal data below are made up for these tests
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "ABCDEFGH12345678"
RANDOM = "aB3dE5gH7jK9mN1pQ3rS5tU7"


def spans(found, column):
    return {r.doc_id: [(secrets.KINDS[s.kind], s.start, s.end) for s in r[column]] for r in found.collect()}


def test_strong_secrets_match_a_plain_scan(make_docs):
    texts = [
        None, "", "no secrets here", f'é token = "{HEX}" end', f"{ACCESS} and {HEX}{HEX}", "PassWord: hunter2hunter2",
        "secret=token:abcdefgh12 password=short", f"api_key='{'x' * 9}' apikey={'y' * 8}", "AKIASHORT token=",
    ]
    got = spans(secrets.find_secrets(make_docs(texts)), "strong_spans")
    assign = re.compile(r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
    for i, text in enumerate(texts):
        text = text or ""
        expected = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 8]
        expected += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        expected += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert got[i + 1] == sorted(expected, key=lambda s: (s[1], secrets.KINDS.index(s[0])))


def test_weak_parts_count_only_together(make_docs):
    far = " word" * 100
    texts = [f"id {RANDOM} alone", f"user_name: alice42 key {RANDOM}", f"user_name: alice42{far} {RANDOM}", f"https://db.example.com/x {RANDOM} {ACCESS}"]
    got = spans(secrets.find_secrets(make_docs(texts)), "secret_spans")
    kinds = {k: [s[0] for s in v] for k, v in got.items()}
    assert kinds == {1: [], 2: ["identifier", "linked"], 3: [], 4: ["endpoint", "linked", "access"]}


def test_redaction_masks_each_secret_once_and_keeps_the_rest(make_docs):
    docs = make_docs([f'a token = "{HEX}" b {HEX}', "plain", None, HEX])
    out = {r.doc_id: r for r in secrets.redact_secrets(docs).collect()}
    assert [out[i].text for i in range(1, 5)] == ['a <secret>" b <secret>', "plain", None, "<secret>"]
    assert out[1].score == "x" and secrets.redact_secrets(docs).columns == docs.columns


def test_dense_texts_are_scanned_whole(make_docs):
    n = 5000
    docs = make_docs(["user_name: alice42 x token=abcdefgh12345 y " * n, "the mit license of x " * n])
    found = {r.doc_id: r for r in secrets.find_secrets(docs).collect()}
    assert len(found[1].strong_spans) == n and len(found[1].secret_spans) == 2 * n and found[2].secret_spans == []
    assert [(s.start, s.end) for s in found[1].secret_spans[-2:]] == [(43 * n - 43, 43 * n - 25), (43 * n - 22, 43 * n - 3)]
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert clean[1] == "<secret> x <secret> y " * n
    places = {r.doc_id: r.phrase_words for r in licenses.scan_licenses(docs).collect()}
    assert places[2] == [5 * i + 1 for i in range(n)]


def test_licence_phrases_and_rules(make_docs):
    texts = [
        "Released under the MIT License. mit-license!", "GNU Lesser General Public License v3", "Licensed under CC BY-NC 4.0.",
        "SPDX-License-Identifier: Apache-2.0", "permit licenses", None, "Überall General Public License, version 3",
    ]
    got = {r.doc_id: r for r in licenses.scan_licenses(make_docs(texts)).collect()}
    assert (got[1].phrase_words, got[1].license_labels, got[1].license_score) == ([3, 5], ["mit"], 0.9)
    assert got[2].license_labels == ["gpl", "lgpl-3.0"]  # the inner licence is only the counted phrase
    assert (got[3].phrase_words, got[3].license_labels) == ([], ["cc-by-nc-4.0"])
    assert (got[4].license_labels, got[4].license_score) == (["apache-2.0"], 1.0)
    assert (got[5].license_labels, got[5].n_words, got[6].n_words) == ([], 2, 0)
    assert (got[7].phrase_words, got[7].phrase_labels, got[7].n_words) == ([1], ["gpl"], 6)


def test_every_licence_rule_finds_its_own_label(make_docs):
    names = sorted({r[0] for r in licenses.rules()})
    found = licenses.scan_licenses(make_docs([f"SPDX-License-Identifier: {n}" for n in names])).collect()
    assert [n for n, r in zip(names, sorted(found, key=lambda r: r.doc_id)) if n not in r.license_labels] == []
    assert len(licenses.rules()) > 200


def ways(parsed):
    """Every text that a parsed expression of words matches, with repeated classes taken as one letter."""
    out = [""]
    for op, arg in parsed:
        op = str(op)
        if op == "LITERAL":
            each = [chr(arg)]
        elif op == "IN":
            each = [chr(a) for o, a in arg if str(o) == "LITERAL"] or ["x"]
        elif op == "BRANCH":
            each = [w for branch in arg[1] for w in ways(branch)]
        elif op == "SUBPATTERN":
            each = ways(arg[3])
        else:
            assert op == "MAX_REPEAT"
            each = [*([""] if arg[0] == 0 else []), *ways(arg[2])]
        out = [a + b for a in out for b in each]
    return out


def test_every_way_to_name_a_licence_is_found(make_docs):
    named = [(label, way) for label, (_, name) in licenses.LICENCES.items() for way in ways(re._parser.parse(name))]
    rows = licenses.scan_licenses(make_docs([f"Foo,\n{way.replace(' ', chr(10)).upper()}." for _, way in named])).collect()
    scores = {r.doc_id: r.license_score for r in rows}
    assert [way for i, (_, way) in enumerate(named) if scores[i + 1] < 0.6] == []
    missed = lambda way, keywords: not any(k in way for k in keywords.split("|"))
    assert [(label, way) for label, way in named if missed(way, licenses.LICENCES[label][0])] == []


def test_licences_named_without_the_word(make_docs):
    texts = {
        "Released under the GNU GPL v3": ("gpl-3.0", 0.9), "Distributed under Apache 2.0": ("apache-2.0", 0.9), "CC BY-SA 4.0": ("cc-by-sa-4.0", 0.6),
        "Creative Commons Attribution 4.0 International": ("cc-by-4.0", 0.6), "the Expat License": ("mit", 0.6), "given to the public\ndomain": ("public-domain", 0.6),
        "the FreeBSD License": ("bsd-2-clause", 0.6), "3-clause BSD": ("bsd-3-clause", 0.6), "CC0": ("cc0-1.0", 0.6), "MIT-0": ("mit-0", 0.6), "submit 0 accounts by post": (None, 0.0),
    }
    rows = sorted(licenses.scan_licenses(make_docs(list(texts))).collect(), key=lambda r: r.doc_id)
    assert [(r.license_labels, r.license_score) for r in rows] == [([label] if label else [], score) for label, score in texts.values()]


def test_surrogates_are_consistent_distinct_and_keep_the_format(make_docs):
    texts = [
        "write ann.lee7@mail.example.com or ANN.LEE7@MAIL.EXAMPLE.COM", "Call +1 (017) 555-7713 or 10.20.30.40.", None,
        "ann.lee7@mail.example.com paid with 4539578763621486", "Mrs. Jane Dormer met Mr. Dormer", "г-жа Анна Петрова", "nothing",
    ]
    docs = make_docs(texts + texts[:1])
    out = {r.doc_id: r for r in pii.replace_personal_data(docs, "k").collect()}
    first, upper = re.findall(r"\S+@\S+", out[1].text)
    assert upper == first.upper() and first in out[4].text and first != "ann.lee7@mail.example.com"
    assert out[8].text == out[1].text and out[3].text is None and out[7].text == "nothing"
    assert re.fullmatch(r"Call \+\d \(\d{3}\) \d{3}-\d{4} or \d+\.\d+\.\d+\.\d+\.", out[2].text) and "7713" not in out[2].text
    card = re.search(r"\d{16}", out[4].text)[0]
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(card))]
    assert card != "4539578763621486" and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    female, surname, again = re.fullmatch(r"Mrs\. (\w+) (\w+) met Mr\. (\w+)", out[5].text).groups()
    assert surname == again and female.endswith("na")
    assert re.fullmatch(r"г-жа [А-Я][а-я]+на [А-Я][а-я]+", out[6].text)
    assert [out[i].n_surrogates for i in (1, 2, 3, 7)] == [2, 2, 0, 0]


def test_names_are_replaced_without_their_title_too(make_docs):
    texts = [
        "Smith came. Mr. John Smith called. Smith's wife and John said SMITH, not Smithson or a smith.", "Prof. Dr. Smith met Dr. Jane O'Brien",
        "Mrs. Jane O'Brien's car: O'Brien sold it", "Smith alone", "Herr Dr. Weber ruft an, Weber@mail.example.com", "O’Mr. Smith",
    ]
    out = {r.doc_id: r for r in pii.replace_personal_data(make_docs(texts), "k").collect()}
    pattern = r"(\w+) came\. Mr\. (\w+) (\w+) called\. (\w+)'s wife and (\w+) said (\w+), not Smithson or a smith\."
    before, given, surname, owner, again, loud = re.fullmatch(pattern, out[1].text).groups()
    assert before == surname == owner == loud.capitalize() != "Smith" and again == given != "John" and out[1].n_surrogates == 5
    other, jane, brien = re.fullmatch(r"Prof\. Dr\. (\w+) met Dr\. (\w+) ([A-Z]'[A-Z]\w+)", out[2].text).groups()
    assert other == surname and out[3].text == f"Mrs. {jane} {brien}'s car: {brien} sold it" and jane.endswith("na")
    assert (out[4].text, out[4].n_surrogates) == ("Smith alone", 0)
    assert len(out) == len(texts)
    assert "Weber" not in out[5].text and re.fullmatch(r"Herr Dr\. \w+ ruft an, \w+@[\w.]+", out[5].text)


def test_phone_numbers_get_one_surrogate_however_written(make_docs):
    texts = ["555-123-4567", "555.123.4567", "555 123 4567", "version 1.555.123.4567 or 12345 123 4567"]
    out = {r.doc_id: r.text for r in pii.replace_personal_data(make_docs(texts), "k").collect()}
    digits = out[1].replace("-", "")
    assert digits != "5551234567" and out[2] == f"{digits[:3]}.{digits[3:6]}.{digits[6:]}" and out[3] == out[2].replace(".", " ")


def test_surrogates_of_a_whole_format_are_distinct_and_new(spark):
    # all 10,000 numbers of four digits, so there is no room left to avoid a collision by luck
    made = pii.surrogate(F.lit("digits"), F.lpad(F.col("id").cast("string"), 4, "0"), "k")
    drawn = spark.range(10000).select(F.lpad(F.col("id").cast("string"), 4, "0").alias("value"), made.alias("made")).toPandas()
    assert sorted(drawn.made) == sorted(drawn.value) and (drawn.made != drawn.value).all()
    for kind, value in {"ip": "0.255.{}.{}", "card": "4539578{}{}", "email": "a{}@b{}.de", "surname": "müller-{}{}", "male": "山{}{}"}.items():
        values = [value.format(i, j) for i in range(10, 40) for j in range(10, 40)]
        rows = spark.createDataFrame([(v,) for v in values], "value string")
        made = [r[0] for r in rows.select(pii.surrogate(F.lit(kind), F.col("value"), "k")).collect()]
        assert len(set(made)) == len(values) and not set(made) & {None} and all(m != v for m, v in zip(made, values, strict=True))


def test_names_keep_their_script_and_titles_in_capitals_count(make_docs):
    # made-up names
    texts = ["Dr. Παπαδόπουλος", "MR. JOHN SMITH and Mr. John Smith", "Mrs. 山田 came", "MR IMAGING", "Dr. Παπαδοπούλου", "Frau Müller"]
    out = {r.doc_id: r.text for r in pii.replace_personal_data(make_docs(texts).withColumn("n_surrogates", F.lit("x")), "k").collect()}
    assert re.fullmatch(r"Dr\. [\u0370-\u03ff]+", out[1]) and out[1] != texts[0] and out[1] != out[5]
    loud, calm = re.fullmatch(r"MR\. ([A-Z]+ [A-Z]+) and Mr\. (\w+ \w+)", out[2]).groups()
    assert loud == calm.upper() != "JOHN SMITH"
    assert re.fullmatch(r"Mrs\. [\u4e00-\u9fff]{2} came", out[3]) and "山田" not in out[3]
    assert out[4] == texts[3] and re.fullmatch(r"Frau \w+rt", out[6]) and "Müller" not in out[6]


def brute_measures(text, least):
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = collections.Counter(zip(w, w[1:], w[2:]))
    lines = [x for x in text.split("\n") if x.strip(" \t\n\r\f\v")]
    repeated, covered, longest = set(), set(), 0
    for i in range(len(w) - 2):
        if windows[tuple(w[i : i + 3])] > 1:
            repeated |= {i, i + 1, i + 2}
    for i in range(len(w)):
        for j in range(i):
            k = 0
            while i + k < len(w) and w[i + k] == w[j + k]:
                k += 1
            if k >= least:
                longest = max(longest, k)
                covered |= {*range(i, i + k), *range(j, j + k)}
    return len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated), len(covered), longest


def test_repetition_matches_brute_force(make_docs, prose):
    base = prose(40, 1)
    texts = [
        None, "", " \n\t ", "one", "a a a a a a a a a", f"{base}\n{base}\nzwölf {base}", prose(80, 2), base + " " + prose(5, 3) + " " + base[: len(base) // 2],
        "ab ab cd\nab ab cd\n\nab ab cd ", "x y z x y z x y", base, base, " ".join("abcab" * 9),
    ]
    limits = repetition.Limits()
    names = ["n_words", "word_chars", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat"]
    got = {r.doc_id: tuple(r[n] for n in names) for r in repetition.text_measures(make_docs(texts)).collect()}
    assert got == {i + 1: brute_measures(t or "", limits.min_repeat) for i, t in enumerate(texts)}


def test_rules_drop_bad_texts_and_keep_all_columns(make_docs, prose):
    good, loud = prose(120, 5), prose(120, 6).upper()
    docs = make_docs([good, loud, "too short", None, " ".join([prose(20, 7)] * 6), good])
    kept = repetition.drop_low_quality(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 6]


def test_listed_spans(make_docs):
    found = secrets.find_secrets(make_docs([f"x {HEX}"]))
    assert found.select(secrets.listed(found.secret_spans)).first()[0] == "hex:2:34"
    assert hashlib.sha256(b"hex:2:34").hexdigest()
