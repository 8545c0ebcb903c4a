"""Near copies, packing, mixing, neighbours, page text and quality scores on small tables."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import components, mixing, neighbours, packing, pages, quality, queries, simhash


def reachable(n, linked):
    """Smallest reachable number of 0..n-1, by repeated passes over all pairs."""
    group = list(range(n))
    changed = True
    while changed:
        changed = False
        for i in range(n):
            for j in range(n):
                if linked(i, j) and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_components_match_brute_force(spark):
    rng = random.Random(3)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(35)] + [(70 + i, 71 + i) for i in range(12)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    pairs = {*links, *((b, a) for a, b in links)}
    expected = reachable(90, lambda i, j: (i, j) in pairs)
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert got == {n: expected[n] for n in nodes}


def test_components_without_links(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("max_bits", [1, 3])
def test_trie_join_finds_all_links(max_bits):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 30, dtype=np.uint64)
    near = [c ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 4), replace=False))) for c in centres for _ in range(9)]
    prints = np.unique(np.concatenate([centres, np.array(near, np.uint64)]))
    width = 64 // (max_bits + 1)
    found = list(range(len(prints)))
    for k in range(max_bits + 1):
        turn = np.uint64(k * width)
        paths = prints << turn | (prints >> (np.uint64(64) - turn) if k else np.uint64(0))
        order = np.argsort(paths)
        first = simhash.join_tries(paths[order], width, max_bits)
        for i, j in zip(order, order[first], strict=True):
            a, b = sorted((found[i], found[j]))
            found = [a if f == b else f for f in found]
    expected = reachable(len(prints), lambda i, j: int(prints[i] ^ prints[j]).bit_count() <= max_bits)
    assert len(set(found)) == len(set(expected)) and all((found[i] == found[expected[i]]) for i in range(len(prints)))


def test_near_copies_form_groups(make_docs, prose):
    long = prose(400, 1)
    texts = [None, long, "", long.upper(), long + " end", prose(400, 2), " ", "two words", "Two  words"]
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(make_docs(texts)).collect()}
    assert found == {1: 1, 2: 2, 3: 1, 4: 2, 5: 2, 6: 6, 7: 1, 8: 8, 9: 8}
    docs = make_docs(texts)
    kept = simhash.drop_near_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 6, 8]


def test_packing_is_exact_and_tight(make_docs, prose, tokenizer_path):
    texts = [
        None, "", "a", prose(700, 1), prose(90, 2), "don't  stop.\n\n  Now 'tis   \t it's <|endoftext|> — 3,5 %", " lead", "trail ", "x" * 500,
        "日本語 テキスト。", *(prose(random.Random(i).randint(1, 60), i) for i in range(60)),
    ]
    rows = packing.pack_documents(make_docs(texts), tokenizer_path, capacity=64).toPandas()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    for doc_id, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc_id - 1] or "", add_special_tokens=False).ids, 2], "<u4")
        ends = (pieces.start + pieces.length).tolist()
        assert [0, *ends] == [*pieces.start, len(ids)] and set(pieces.length[1:]) <= {64}
        assert [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(pieces.start, ends, strict=True)] == pieces.ids_crc32.tolist()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        ends = (sequence.offset + sequence.length).tolist()
        assert [0, *ends[:-1]] == sequence.offset.tolist() and ends[-1] <= 64
    assert rows.doc_id.nunique() == len(texts)
    assert rows.sequence_id.nunique() <= 1.05 * rows.length.sum() / 64 + 1


def test_best_fit_uses_the_tightest_bin():
    bins, offsets, room = packing.best_fit(np.array([3, 7, 6, 4, 10]), 10)
    assert sorted(room.tolist()) == [0, 0, 0] and bins[0] == bins[1] and bins[2] == bins[3] and offsets[0] == 7


def test_mix_reaches_weights_and_keeps_every_row(make_docs, prose):
    sources = ["big"] * 80 + ["small"] * 8 + [None] * 4
    docs = make_docs([prose(50, i) for i in range(92)], sources)
    mix = mixing.mix_sources(docs, min_entropy=0.9, max_repeats=10).toPandas()
    assert set(mix.doc_id) == set(range(1, 93))
    share = mix.source.fillna("none").value_counts(normalize=True)
    weight = mix.groupby(mix.source.fillna("none")).mix_weight.first()
    assert abs(weight.sum() - 1) < 1e-9 and (share - weight).abs().max() < 0.03
    assert -(weight * np.log(weight)).sum() == pytest.approx(0.9 * np.log(3), abs=1e-3)
    start = mix[mix.mix_position < 0.5].source.fillna("none").value_counts(normalize=True)
    assert (start - weight).abs().max() < 0.15


def test_repetition_limit_and_budget(make_docs, prose):
    docs = make_docs([prose(50, i) for i in range(44)], ["big"] * 40 + ["small"] * 4)
    assert mixing.mix_sources(docs, min_entropy=1.0, max_repeats=2).groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2
    part = mixing.mix_sources(docs, min_entropy=0.0, budget=1100).toPandas()
    assert 900 <= 50 * len(part) <= 1100 and part.doc_id.is_unique


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 16)).astype(np.float32)
    vectors[100:140] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0] * 3), rows[7]]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") % 10 == 0, 20).toPandas()
    scores = vectors.astype(float) @ vectors.astype(float).T
    for query, got in found.sort_values("rank").groupby("query_id"):
        order = [j for j in np.lexsort((np.arange(300), -np.round(scores[query], 9))) if j != query][:20]
        assert got.vec_id.tolist() == order and np.allclose(got.score, scores[query][order], atol=1e-12)
    assert found.query_id.nunique() == 30


def test_page_text_layout():
    html = """<title>t</title><h1>Head</h1>a<b>b</b>  c<table><tr><th>Name<th>Qty<tr><td>Kiwi fruit<td>3</table>
    <ol start=3><li>one<li>two<ul><li>x<br>y</ul></ol><p hidden>no<p>yes<div style="display: none">no</div>
    <pre>  a
   b</pre>end &amp; &lt;ok<script>if (a < b) {}</script>"""
    assert pages.page_text(html).split("\n") == [
        "Head", "", "ab c", "", "Name        Qty", "Kiwi fruit  3", "", "3. one", "4. two", "   - x", "     y", "", "yes", "", "  a", "   b", "", "end & <ok",
    ]


def test_text_ends_an_open_head():
    head = "<html><head><title>t</title> <style>s</style> "
    assert pages.page_text(head + "plain <b>bold</b><p>block") == "plain bold\n\nblock"
    assert pages.page_text(head + "<font>one</font> <a>two</a><br>three") == "one two\nthree"
    assert pages.page_text(head + "<meta name=a><script>x</script></head><body>shown") == "shown"


def test_deeply_nested_elements_stay_hidden_and_close_in_order():
    deep = "<div>" * 300
    inner = "<script>x</script><style>y</style><span hidden>z<b>z</b>z</span><div>a</div>b<table><tr><td>c<td>d</table>"
    assert pages.page_text(deep + inner + "</div>" * 300 + "end").split() == ["a", "b", "c", "d", "end"]
    assert pages.page_text(deep + "a<div hidden>x</div>b") == "ab"
    outer = "<div hidden>" + deep + "x" + "</div>" * 300 + "still hidden</div>shown"
    assert pages.page_text(outer) == "shown"
    assert pages.page_text("<b>" * 50000 + "<p>a</i>" * 50000).split() == ["a"] * 50000


def test_page_text_of_odd_pages(spark):
    odd = [None, "", "plain", "<", "<div" * 50, "</p></table>x", "<p>" * 3000 + "deep", "<table><td>a<table><td>b</table></table>", "<!-- x"]
    frame = spark.createDataFrame([(i, h, "old") for i, h in enumerate(odd)], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in pages.extract_text(frame).collect()}
    assert got[0] == got[1] == "" and got[2] == "plain" and got[5] == "x" and got[6] == "deep" and got[7].split() == ["a", "b"]


def test_quality_scores_learn_from_document_labels(spark, prose):
    texts = [prose(150, i) + (" $$$ ###" * 20 if i % 3 == 0 else "") + " " + prose(150, i + 1000) for i in range(240)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(240) if i % 5], "doc_id long, quality int")
    model = quality.train(docs, labels, "quality")
    scores = {r.doc_id: r.score for r in quality.score_documents(docs, model).collect()}
    assert len(scores) == 242 and all(0 <= s <= 1 for s in scores.values())
    held = [i for i in range(240) if i % 5 == 0]
    assert np.mean([(scores[i] > 0.5) == (i % 3 != 0) for i in held]) > 0.9


def test_a_text_has_the_same_features_after_any_other():
    for text in (b"word", b"one two two", b" led by a blank", b"", b"long " * 2000):
        alone, _ = quality.encode([text])
        for other in (b"no blank at the end", b"blank at the end ", b"", b"word"):
            both, counts = quality.encode([other, text, other])
            assert np.array_equal(both[counts[0] : counts[0] + counts[1]], alone)


def test_quality_scores_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    model = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"), "quality")
    assert quality.score_documents(docs, model).first().score == 0.5


def test_all_queries_take_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    for query in (
        queries.source_mix, queries.pseudonymised_documents, queries.vector_neighbours, queries.packed_sequences, queries.quality_scores,
        queries.license_labels, queries.page_texts, queries.repetition_verdicts, queries.secret_spans, queries.near_duplicate_groups,
    ):
        assert query(spark, str(tmp_path)).count() == 0
