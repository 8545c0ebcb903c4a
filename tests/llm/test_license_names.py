"""Licences found by short names and by their own words, and everyday sentences that name none."""

from __future__ import annotations

from tillroll.llm import licenses

NAMED = {
    "Released under the GNU GPL.": "gpl",
    "It is LGPL v2.1 software": "lgpl-2.1",
    "AGPLv3": "agpl-3.0",
    "code under MPL 2.0": "mpl-2.0",
    "Distributed under Apache 2.0": "apache-2.0",
    "the Sun Public License": "spl-1.0",
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the": "mit",
    "Redistribution and use in source and binary forms, with or without\n modification, are permitted provided that": "bsd",
}
UNNAMED = [
    "Apache 2.4 on Linux",
    "installed FreeBSD",
    "took artistic license with the story",
    "for example 2 new BSD machines",
    "a simple 1 1 draw",
]


def test_names_and_openings(make_docs):
    found = sorted(licenses.scan_licenses(make_docs([*NAMED, *UNNAMED])).collect(), key=lambda r: r.doc_id)
    assert [r.license_labels for r in found] == [[label] for label in NAMED.values()] + [[]] * len(UNNAMED)
    assert len(licenses.rules()) > 400
