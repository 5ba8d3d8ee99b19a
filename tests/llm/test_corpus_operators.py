"""Corpus operators against plain computations, on small made-up texts with odd rows."""

from __future__ import annotations

import random
import time
import tracemalloc

import numpy as np
import pytest

import plain
from ledgerline.llm import (decontamination, jaccard_join, licences, page_text, quality, repeated_passages,
                            sentencepiece_codec, sharding, toxicity, url_rules)
from ledgerline.llm.components import connected_components
from ledgerline.llm.suffix_array import repeated_starts, suffix_array

SCHEMA = "doc_id long, text string, items string, spans string, node string, shard string"


def _texts() -> dict[int, str | None]:
    """Random texts (made up for the test) with copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma", "délta", "eps", "zeta", "eta", "theta", "iota", "kappa", "a", "#1", "|"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(30)) * (rng.random() < 0.5) for _ in range(n))
    base, passage = prose(120).split(), prose(45)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "one", 5: "two words", 6: "x " * 3000, 7: "ab" * 700}
    for i in range(10, 40):
        near = list(base)
        for _ in range(rng.randrange(7)):
            near[rng.randrange(len(near))] = "changed"
        texts[i] = " ".join(near)
    for i in range(40, 60):
        texts[i] = prose(40) + "\n" + passage + "\n" + prose(rng.randrange(60))
    texts[60] = texts[61] = prose(200)
    texts[62] = prose(20_000)
    return texts


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "x", "x", "x", "x") for k, t in texts.items()], SCHEMA).repartition(3).cache()


def test_similarity_groups_match_brute_force(docs, texts):
    want = plain.components(texts)
    got = {r.doc_id: (r.component_id, r.n_shingles) for r in jaccard_join.link_texts(docs).collect()}
    assert got == {k: (want[k], len(plain.shingles(t))) for k, t in texts.items()}
    assert jaccard_join.link_texts(docs.limit(0)).count() == 0


def test_families_of_edited_copies_near_the_limit(spark):
    """Texts are made up for the test: copies with so many edits that about half of them still link."""
    rng, texts = random.Random(1), {}
    for size in (40, 90, 200):
        base = [f"w{rng.randrange(3_000)}" for _ in range(size)]
        for _ in range(40):
            words = list(base)
            for _ in range(rng.randrange(1 + size // 18)):
                at, edit = rng.randrange(len(words)), rng.choice("rdi")
                words[at:at + (edit != "i")] = [] if edit == "d" else [f"e{rng.randrange(10**6)}"]
            texts[len(texts)] = " ".join(words)
    got = {r.doc_id: r.component_id for r in jaccard_join.link_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    want = plain.components(texts)
    assert got == want and len(set(want.values())) > 6


@pytest.mark.parametrize("common", [3, 20_000])
def test_repeated_spans_match_brute_force(docs, texts, common):
    gone = plain.without_repeats(texts, 200)
    spans = {r.doc_id: r.spans for r in repeated_passages.repeated_spans(docs, "doc_id", "text", 200, common).collect()}
    for key, flags in gone.items():
        got = np.zeros(len(flags), bool)
        for span in spans.get(key, []):
            got[span["begin"]:span["end"]] = True
        assert got.tolist() == flags, key


def test_a_line_in_many_texts_is_compared_in_parts(spark):
    """Texts are made up for the test: one line of 190 or 230 bytes with different words around it."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(7))
    line = " ".join(word() for _ in range(40))
    texts = {i: " ".join(word() for _ in range(40)) + line[:230 if i % 3 else 190] + " ".join(word() for _ in range(40)) for i in range(60)}
    texts |= {60: texts[1], 61: texts[2][100:500]}
    gone = plain.without_repeats(texts, 200)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for together in (1_000, 10_000_000):
        spans = {r.doc_id: r.spans for r in repeated_passages.repeated_spans(df, "doc_id", "text", 200, together=together).collect()}
        for key, flags in gone.items():
            got = np.zeros(len(flags), bool)
            for span in spans.get(key, []):
                got[span["begin"]:span["end"]] = True
            assert got.tolist() == flags, (together, key)


def test_removed_passages_leave_whole_characters(docs, texts):
    gone = plain.without_repeats(texts, 200)
    out = repeated_passages.remove_from_text(docs)
    assert out.columns == docs.columns
    for row in out.collect():
        whole, flags = texts[row.doc_id], gone[row.doc_id]
        if not any(flags):
            assert row.text == whole
        else:
            assert len(row.text.encode()) <= flags.count(False)
    kept = {r.doc_id: r for r in repeated_passages.remove_repeats(docs).collect()}
    assert all(kept[k].n_removed == sum(flags) and len(kept[k].kept) == kept[k].n_bytes - sum(flags) for k, flags in gone.items())


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(1)
    for _ in range(50):
        data = bytes(rng.choice(b"ab\xff") for _ in range(rng.randrange(200)))
        order = suffix_array(np.frombuffer(data, np.uint8), 200).tolist()
        assert order == sorted(range(len(data)), key=lambda i: data[i:])


def test_repeated_strings_are_found_in_little_memory():
    data = np.random.default_rng(1).integers(97, 123, 500_000, np.uint8)
    data[300_000:300_300] = data[:300]
    room = np.arange(len(data), 0, -1, dtype=np.int32)
    tracemalloc.start()
    try:
        starts = repeated_starts(data, room, 200)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.flatnonzero(starts).tolist() == [*range(101), *range(300_000, 300_101)]
    assert peak < 32 * len(data)


def test_benchmark_passages_match_brute_force(spark, docs, texts):
    words = texts[40].split()
    items = [(1, " ".join(words[3:30])), (2, texts[60]), (3, None), (4, ""), (5, "One"), (6, "two, words"), (7, " ".join(words[50:63])),
             (7, " ".join(words[50:63])), (8, "nowhere to be found in any of these texts at all, not even once here")]
    found = decontamination.contamination(docs, spark.createDataFrame(items, "item_id int, text string"))
    for row in found.collect():
        n, hit, names = plain.contamination(texts[row.doc_id], items)
        assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (n, hit, names, hit > 0 and 20 * hit >= n)
    none = decontamination.contamination(docs, spark.createDataFrame([], "item_id int, text string"))
    assert none.where("n_hit > 0").count() == 0 and none.count() == len(texts)


def test_quality_measures_match_brute_force_and_order_keeps_verdicts(docs, texts):
    measured = quality.base_measures(docs).cache()
    for row in measured.collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == plain.measures(texts[row.doc_id])
    rules = quality.text_rules()
    ordered = quality.order_rules(measured, rules)
    assert {r.name for r in ordered} == {r.name for r in rules}
    kept = measured.select(quality.cascade(rules).alias("a"), quality.cascade(ordered[::-1]).alias("b")).collect()
    assert all(row.a == row.b for row in kept)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 3), (7, 2)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert got == {i: 1 for i in range(1, 31)} | {i: 100 for i in range(100, 140)}


def test_blocks_reach_equivalent_pages_but_not_allowed_ones(spark):
    link = '<html><link href="{}" rel="canonical"></html>'
    pages = [(1, "https://Bad.example/x/1?q=1", ""), (2, "http://mirror.example/y", link.format("https://bad.example/x/1")),
             (3, "http://good.example/z", link.format("http://mirror.example/y")), (4, "http://other.example/", None), (5, None, ""),
             (6, "no address", ""), (7, "http://deep.mirror.example/y#top", '<meta http-equiv="refresh" content="0; url=http://mirror.example/y">')]
    df = spark.createDataFrame(pages, "page_id int, url string, html string").selectExpr("*", "'x' as node", "'x' as rule")
    rules = [url_rules.UrlRule("block", "bad.example/x/"), url_rules.UrlRule("allow", "good.example/")]
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_rules.judge_urls(df, rules, url_rules.page_links(df)).collect()}
    assert got == {1: ("bad.example", "bad.example/x/", "block"), 2: ("mirror.example", None, "block"), 3: ("good.example", "good.example/", "allow"),
                   4: ("other.example", None, "allow"), 5: ("", None, "allow"), 6: ("", None, "allow"), 7: ("deep.mirror.example", None, "block")}


def test_blocks_come_from_linked_urls_and_keep_to_their_query(spark):
    """Pages are made up for the test."""
    link = '<link rel="canonical" href="{}">'
    pages = [(1, "http://a.example/x", link.format("https://bad.example/x/never-crawled")), (2, "http://a.example/view?id=1", link.format("http://bad.example/x/?a=1&amp;b=2")),
             (3, "http://a.example/view?id=2", ""), (4, "http://a.example/view?id=3", link.format("?id=1")), (5, "http://a.example/y", link.format("/y?next=http://bad.example/x/")),
             (6, "https://www.a.example/view?id=1#top", "")]
    df = spark.createDataFrame(pages, "page_id int, url string, html string")
    judged = url_rules.judge_urls(df, [url_rules.UrlRule("block", "bad.example/x/")], url_rules.page_links(df))
    assert {r.page_id: r.verdict for r in judged.collect()} == {1: "block", 2: "block", 3: "allow", 4: "block", 5: "allow", 6: "block"}


def test_shards_are_even_gapless_and_move_few_rows(spark):
    df = spark.range(4_000).selectExpr("id as key", "'x' as slot")
    rows = sharding.assign_shards(df, "key", [1.0] * 4).collect()
    shards = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert all(slots == list(range(len(slots))) and 850 < len(slots) < 1150 for slots in shards.values())
    moved = [r for r in rows if r.grown_shard != r.shard]
    assert all(r.grown_shard == 4 for r in moved) and 650 < len(moved) < 950
    heavy = sharding.assign_shards(df, "key", [1.0, 3.0]).where("shard = 1").count()
    assert 2_850 < heavy < 3_150


def test_pieces_equal_the_library(spark, docs, texts):
    import sentencepiece

    model = sentencepiece_codec.model_file()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    odd = {i: "".join(random.Random(i).choice(" ab\n▁éß中😀\x00012<s>=()-.") for _ in range(i % 90)) for i in range(1_000, 1_400)}
    odd |= {2_000 + n: "a" * (n % 2) + " " * n for n in range(120)}
    codec = sentencepiece_codec.PieceCodec(model)
    ids, offsets = codec.encode(list(odd.values()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == library.encode(list(odd.values()))
    rows = sentencepiece_codec.decode_ids(sentencepiece_codec.encode_texts(docs, model), model).collect()
    for row in rows:
        want = library.encode(texts[row.doc_id] or "")
        assert row.ids == want and row.decoded == library.decode(want)


def test_toxic_words_are_found_when_misspelt(spark):
    """Texts and labels are made up for the test; the toxic words are harmless stand-ins."""
    rng = random.Random(3)
    clean = lambda n: [rng.choice("river mountain window garden letter market silver number orange paper".split()) for _ in range(n)]
    rows = []
    for i in range(600):
        words = clean(60)
        if i % 4 == 0:
            for _ in range(3):
                words[rng.randrange(60)] = rng.choice(["blorptrash", "snarkfool"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(toxicity.training_texts(df.drop("toxic"), df.drop("text"), "doc_id", "text", "toxic"))
    unseen = [(1, " ".join(clean(57) + ["blorptrashh", "snarkfoool", "xblorptrash"])), (2, " ".join(clean(60))), (3, ""), (4, None)]
    score = {r.doc_id: r.score for r in toxicity.score_texts(spark.createDataFrame(unseen, "doc_id long, text string"), model).collect()}
    assert score[1] > 0.5 > 0.3 > score[2] and all(0 <= s <= 1 for s in score.values())


def test_licence_lines_are_named(spark, texts):
    others = [line for text in texts.values() for line in (text or "").split("\n") if line.strip()][:300]
    model = licences.fit(others)
    rows = [(1, "some words\nReleased under the MIT License.\nmore words"), (2, "Licensed under the Apache License, Version 2.0."),
            (3, None), (4, ""), (5, "the market sells a river of licensed fruit")]
    found = {r.doc_id: (r.n_lines, [(n["line"], n["family"]) for n in r.notices])
             for r in licences.scan(spark.createDataFrame(rows, "doc_id int, text string"), model).collect()}
    assert found == {1: (3, [(1, "MIT")]), 2: (1, [(0, "Apache")]), 3: (1, []), 4: (1, []), 5: (1, [])}


def test_article_is_found_with_and_without_marks(spark):
    page = ('<html><head><title>T</title></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy</div>{}<h1>A &amp; B</h1>'
            '<p>First  line\nof the <b>text</b>.<br>Second<div class="comments"><p>So bad</p></div><p>Last.</p>{}<footer>Copyright</footer></body></html>')
    pages = spark.createDataFrame([(1, page.format("<article>", "</article>")), (2, page.format("<div>", "</div>")), (3, None), (4, ""), (5, "<p>cut <b")],
                                  "page_id int, html string")
    weights = page_text.learn_weights(pages, "page_id")
    got = {r.page_id: r.text for r in page_text.extract_text(pages, weights).collect()}
    article = "A & B\nFirst line of the text.\nSecond\nLast."
    assert got == {1: article, 2: article, 3: "", 4: "", 5: "cut"}


def test_article_is_found_in_wrappers_and_beside_marked_teasers(spark):
    """Pages are made up for the test."""
    line = "These are the words of a long line that stands in the article of this page."
    page = '<html><body>{}<nav><a href="/">Home</a></nav><div class="sidebar">Read this too</div>{}<footer>Copyright</footer>{}</body></html>'
    body = f"<p>{line}</p>" * 6
    marked = [(i, page.format("", f"<article>{body}</article>", "")) for i in range(5)]
    teasers = "<article>More</article><article>Others</article>"
    odd = [(10, page.format('<div class="layout has-sidebar">', f"<article>{body}</article>", "</div>")),
           (11, page.format('<form id="search-page"><div class="no-sidebar">', body, "</div></form>")),
           (12, page.format("", body + teasers, "")),
           (13, page.format("", f"<article>{body}</article><p>Part two</p><article>{body}</article>", ""))]
    weights = page_text.learn_weights(spark.createDataFrame(marked, "page_id int, html string"), "page_id")
    got = {i: page_text.main_text(html, weights).split("\n") for i, html in odd}
    assert got[10] == got[11] == [line] * 6
    assert got[12][:6] == [line] * 6
    assert got[13] == [line] * 6 + ["Part two"] + [line] * 6


@pytest.mark.parametrize("tag", ['<p class=x">', "<p don't>", '<p title=a"b\'c>', "<p class = 'x>y'>", '<p a="1"b="2>3">', "<p x=>"])
def test_stray_quotes_in_tags_lose_no_text(tag):
    """Pages are made up for the test."""
    assert page_text.main_text(f"{tag}Hello world one</p><p>Second para</p>", {}) == "Hello world one\nSecond para"


def test_time_follows_the_length_of_pages_with_unclosed_tags():
    """The page is made up for the test; sixteen times as long, it may take 40 times as long but not 256."""
    for unit in ("<div><font>word ", "<div class=ad>word ", "<p a='", "<", "<a b "):
        took = []
        for times in (1_000, 16_000):
            start = time.process_time()
            page_text.main_text(unit * times, {})
            took.append(time.process_time() - start)
        assert took[1] < 40 * max(took[0], 0.02), unit


def test_shingles_of_all_texts_are_computed_and_shuffled_once_for_the_index(spark, monkeypatch):
    plans, cut = [], jaccard_join.cut_lineage

    def noted(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return cut(df)

    monkeypatch.setattr(jaccard_join, "cut_lineage", noted)
    words = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen twenty"
    texts = spark.createDataFrame([(1, words), (2, f"{words} more"), (3, "another text that links with nothing at all"), (4, words)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard_join.link_texts(texts).collect()}
    assert found == {1: 1, 2: 1, 3: 3, 4: 1}
    assert max(plan.count("MapInPandas") for plan in plans) == 1


def test_only_texts_in_a_pair_are_shuffled_to_compare_them(spark):
    texts = spark.createDataFrame([(i, f"one two three four five six seven {i // 2}") for i in range(40)], "set long, text string")
    pairs = spark.createDataFrame([(1, 0), (3, 2), (5, 0)], "a long, b long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        linked = jaccard_join._linked(pairs, texts)
        assert sorted(map(tuple, linked.collect())) == [(1, 0), (3, 2)]
        # Both sides are reduced to the texts of a pair before they are dealt out.
        assert linked._jdf.queryExecution().optimizedPlan().toString().count("strategy=broadcast") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
