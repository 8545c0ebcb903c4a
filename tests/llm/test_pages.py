"""Layout of page texts, on made-up pages."""

from __future__ import annotations

import time

from tillroll.llm import mixing, packing, pages


def test_only_hidden_text_is_left_out():
    shown = '<p style="backface-visibility: hidden">a</p><p style="color:red; visibility : hidden">b</p><p style="DISPLAY:none">c</p>d'
    assert pages.page_text(shown) == "a\n\nd"


def test_spanning_cells_and_numbered_items():
    rows = "<tr><td>one<td>two<td>three</tr><tr><td colspan=2>wide<td>x</tr><tr><td>1<td colspan=99999999>2</tr>"
    assert pages.page_text(f"<table>{rows}</table>").split("\n") == ["one  two  three", "wide      x", "1    2"]
    assert pages.page_text("<ol start=3><li>a<li value=7>b<li>c</ol>").split("\n") == ["3. a", "7. b", "8. c"]


def test_a_long_cell_does_not_pad_the_others():
    rows = "<tr><td>a<td>b</tr>" * 3000
    text = pages.page_text(f"<table><tr><td>{'long ' * 8000}<td>b</tr>{rows}</table>")
    assert len(text) < 100_000 and text.endswith("a  b")


def test_broken_tags_take_little_time():
    began = time.monotonic()
    assert pages.page_text("before 1 < 2 " + "<a " * 20_000) == "before 1 < 2"
    assert pages.page_text("x" + "<a " * 20_000 + ">after") == "xafter"
    assert pages.page_text("no tags, 1 < 2") == "no tags, 1 < 2"
    assert time.monotonic() - began < 5


def test_words_of_scripts_without_blanks(spark):
    texts = ["two words", "日本語 テスト", "", None, "mixed日本 text"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r.n for r in rows.select(mixing.word_count(rows.text).alias("n")).collect()] == [2, 6, 1, 1, 4]


def test_packing_ends_with_one_merge(spark, tokenizer_path, monkeypatch):
    # groups of ten pieces, each a little over half a sequence, leave the small ones to the last merge
    monkeypatch.setattr(packing, "GROUP_PIECES", 10)
    docs = spark.createDataFrame([(i, "word " * (600 if i % 10 else 60)) for i in range(200)], "doc_id long, text string")
    packed = packing.pack_documents(docs, tokenizer_path).collect()
    assert len(packed) == 200 and len({(r.sequence_id, r.offset) for r in packed}) == 200
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024
    assert sum(2 * used <= 1024 for used in ends.values()) <= 1
