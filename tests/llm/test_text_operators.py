"""The training-text operators on small tables made up for the tests, odd rows included."""

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumlens.llm import conversations, decontaminate, language, licenses, minhash, mixing, repeats, sharding, spots, suffixes, wrappers
from forumlens.llm.text import run_key, run_text, word_blocks, word_runs, words_of

SCHEMA = "doc_id long, text string, lang string, source string, hit_id long"


def numbered(first, n, word="w"):
    return " ".join(f"{word}{i}" for i in range(first, first + n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [
        numbered(0, 60),
        numbered(0, 60),
        numbered(0, 58) + " other ending",
        numbered(500, 40) + " " + numbered(0, 14) + " " + numbered(700, 5),
        "Only Four words here",
        "only four\nWORDS here",
        "",
        None,
        "  \t ",
        "Released under the MIT License. CC BY-NC 4.0, Apache License, Version 2.0",
        "x " * 3000 + "end",
        "été über niño 🙂 " * 12,
    ]
    rows = [(i, t, "en" if i % 3 else None, ["a", "b", None][i % 3], i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(11, texts[11], "en", "a", 0)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_contamination_counts_every_word_inside_a_window(spark, docs, empty):
    items = spark.createDataFrame([(1, numbered(0, 14).upper()), (2, "four words"), (3, None), (10, numbered(0, 13))], "item_id long, text string")
    rows = {r["doc_id"]: r for r in decontaminate.contamination(docs, items).collect()}
    assert (rows[3]["n_words"], rows[3]["n_hit"], rows[3]["item_ids"]) == (59, 14, ["1", "10"])
    assert rows[3]["spans"][0].asDict() == {"start": 40, "end": 54}
    assert (rows[4]["n_hit"], rows[4]["item_ids"], rows[4]["contaminated"]) == (2, ["2"], True)
    assert (rows[7]["n_words"], rows[7]["n_hit"], rows[7]["contaminated"]) == (0, 0, False)
    assert decontaminate.contamination(docs, items).count() == docs.count()
    assert decontaminate.drop_contaminated(docs, items.limit(0)).count() == docs.count()
    assert decontaminate.contamination(empty, items).count() == 0


def brute_force_repeats(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        raw = (text or "").encode()
        removed = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                removed[i : i + 100] = b"\1" * 100
            seen.add(raw[i : i + 100])
        out[doc_id] = (bytes(b for b, r in zip(raw, removed) if not r), sum(removed))
    return out


@pytest.mark.parametrize("stretch", [repeats.STRETCH, 150])
def test_repeated_passages_match_brute_force(spark, docs, empty, monkeypatch, stretch):
    monkeypatch.setattr(repeats, "STRETCH", stretch)
    monkeypatch.setattr(repeats, "ARRAY", 4 * stretch)
    rng = np.random.default_rng(3)
    shared = ["".join(rng.choice(list("ab é"), 130)) for _ in range(4)]
    rows = [(i, "".join(shared[k] if k < 4 else "".join(rng.choice(list("abc"), 40)) for k in rng.integers(0, 8, 6))) for i in range(40)]
    rows += [(40, "z" * 400), (41, "zy" * 200), (42, None), (43, "z" * 99)]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_removed"]) for r in found} == brute_force_repeats(rows)
    assert repeats.without_repeats(empty).count() == 0


def test_repeated_and_missing_ids_are_kept_apart(spark):
    one, two = numbered(0, 60), numbered(200, 60)
    rows = [(None, one, 1), (3, two + one, 2), (3, numbered(400, 9), 3), (3, numbered(400, 9), 4), (3, two + "x", 5), (None, None, 6), (9, one, 7)]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string, start long")).collect()
    removed = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in found)
    # Of the two texts with id 3 that begin alike, the later one by hash loses the beginning.
    assert len(found) == len(rows)
    assert [r for r in removed if r[0] != 3] == [(0, 0, 0), (0, len(one), 0), (9, len(one), len(one))]
    assert sum(r[2] for r in removed if r[0] == 3) == len(one) + len(two)


def test_phrases_in_many_texts_are_compared_in_small_groups(spark, monkeypatch):
    rng = np.random.default_rng(5)
    phrases = ["".join(rng.choice(list("abcdefgh"), n)) for n in (40, 70, 97)]
    around = ["".join(rng.choice(list("abcdefgh"), 90)) for _ in range(12)]
    rows = [(i, "".join(around[k] + phrases[i % 3] for k in rng.integers(0, 12, 3)) + "".join(rng.choice(list("xyz"), 70))) for i in range(60)]
    monkeypatch.setattr(repeats, "CROWD", 4)
    compared, split = [], repeats.split_crowds

    def watched(crowded, work):
        parts, copies = split(crowded, work)
        compared.append(max(r["count"] for r in parts.groupBy("anchor").count().collect()))
        return parts, copies

    monkeypatch.setattr(repeats, "split_crowds", watched)
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_removed"]) for r in found} == brute_force_repeats(rows)
    assert compared and max(compared) <= 4


def test_suffix_order_is_that_of_plain_sorting():
    rng = np.random.default_rng(0)
    for _ in range(60):
        text = rng.integers(0, int(rng.integers(1, 5)), int(rng.integers(1, 150))).astype(np.uint8)
        raw = text.tobytes()
        order = suffixes.suffix_order(text, 200)
        assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
        for most in (3, 8, 100):
            shared = [0] + [len(os.path.commonprefix([raw[a:], raw[b:]])) for a, b in zip(order, order[1:])]
            assert suffixes.common_prefixes(text, order, most).tolist() == [min(most, n) for n in shared]


def test_fingerprints(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = spots.fingerprint_report(spark, str(tmp_path)).collect()
    assert len(rows) == docs.count()
    by_id = {r["doc_id"]: r for r in rows}
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    whole, following = texts[2], texts[3]
    half = len(whole) // 2
    assert by_id[2]["edited_sha256"] == hashlib.sha256((whole[: len(whole) - half] + following[:half]).encode()).hexdigest()
    assert by_id[0]["fingerprint"] == by_id[1]["fingerprint"] and by_id[0]["near_next"] == 1.0
    assert by_id[6]["fingerprint"] == by_id[7]["fingerprint"]
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in rows)


def test_language_is_learned_and_unknown_without_letters(spark):
    words = {"en": "the cat and this house with that", "de": "der hund und das schloss nicht ist", "fr": "le chien est dans une maison avec"}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(words[k].split(), 12)), k) for i, k in enumerate(list(words) * 60)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "this house and the cat"), (2, "12 + 3"), (3, None), (4, "das ist der hund")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in language.with_language(asked, model).collect()}
    assert [got[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["en", "und", "und", "de"]
    assert got[2]["rejected"] and not got[1]["rejected"]
    assert language.train([], []).predict("word") == ("und", 0.0)


def test_languages_without_labels_are_rejected(spark):
    words = {"en": "the cat and this house with that", "de": "der hund und das schloss nicht ist", "fr": "le chien est dans une maison avec"}
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice(words[k].split(), 12)), k) for i, k in enumerate(list(words) * 60)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(labelled)
    foreign = ["kissa ja koira ovat talossa mutta ei sada", "kot i pies w domu ale nie pada", "кошка и собака в доме", "qxzv wkjh zzxq vbnm"]
    asked = spark.createDataFrame(list(enumerate(foreign)), "doc_id long, text string")
    assert [r["rejected"] for r in language.with_language(asked, model).collect()] == [True] * 4
    assert language.with_language(labelled, model).where("rejected").count() <= 2


def test_wrapper_marks_optional_and_repeated_groups():
    pages = ["<body><div>Site</div><h1>A</h1><p>x<p>y &amp; z</body>", "<body><div>Site</div><h1>B</h1><p>q</p><ul><li>1<li>2</ul></body>"]
    wrapper = wrappers.merged(*[wrappers.wrapper_of(wrappers.parse(p)) for p in pages])
    assert wrapper.expression() == "<page><body><div>Site</div><h1>#</h1>(<p>#</p>)+(<ul>(<li>#</li>)+</ul>)?</body></page>"


def test_main_text(spark, empty):
    article = "<nav><a>Menu</a></nav><article><h1>A  title</h1><p>One <b>bold</b>\n line &lt;1&gt;<div class='ad'>Buy</div><p>Two</article><div id=comments>Nice</div>"
    rows = [(1, "http://a.example/x", article), (2, None, None), (3, "http://a.example/y", ""), (4, "http://b.example/", "<p>Plain<p>page")]
    got = {r["page_id"]: r["text"] for r in wrappers.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "A title\nOne bold line <1>\nTwo", 2: "", 3: "", 4: "Plain\npage"}


def page_text(*pages):
    """The text of the first of a host's pages."""
    wrapper = wrappers.wrapper_of(wrappers.parse(pages[0]))
    for page in pages[1:]:
        wrapper = wrappers.merged(wrapper, wrappers.wrapper_of(wrappers.parse(page)))
    return wrappers.main_text(pages[0], wrappers.rule_of(wrappers.unpack(wrappers.pack(wrapper)), len(pages)))


@pytest.mark.parametrize(
    "page",
    [
        "<body class='single no-sidebar'><article><p>Text</article><div class=sidebar>Links</div>",
        "<body class=sidebar><div class='content has-sidebar'><p>Text</div><div class=sidebar>Ad</div>",
        "<article class='post has-comments comments'><p>Text</p><div class='comments'>A long answer to the text</div></article>",
        "<form id=form1><div class='social'><p>Text</p></div></form><nav>x</nav>",
        "<div class=related><article>Text</article></div>",
    ],
)
def test_marks_of_the_page_do_not_hide_the_article(page):
    assert page_text(page) == "Text"


@pytest.mark.parametrize(
    "page",
    [
        "<header><h1>Site</h1></header><article><header class=entry-header><h1>Title</h1></header><p>Text</article>",
        "<article><h1>Title</h1><svg/><p>Text</p></article><footer>x</footer>",
        "<article><h1>Title</h1><div><button>Share<p>Text</p></div></article>",
        "<article><h1>Title</h1><svg><g><text>drawn</text></g></svg><select><option>one</select><p>Text</p></article>",
        "<article><h1>Title</h1><p>Text</article><article class='comment-body' id=comment-7><p>An answer</article>",
        "<article><h1>Title</h1><p>Text</p><div class=post-tags><a>tag</a></div></article>",
    ],
)
def test_title_and_text_without_controls_and_answers(page):
    assert page_text(page) == "Title\nText"


def test_repeated_articles_beside_a_single_one_are_teasers():
    story = "<div class=page><article><h1>{0}</h1><p>{1}</p></article></div><section>" + "<article><h3>Other story</h3></article>" * 3 + "</section>"
    pages = [story.format(name, "long text " * 30) for name in ("One", "Two")]
    assert page_text(*pages) == "One\n" + ("long text " * 30).strip()
    assert page_text("<article>First post</article><article>Second post</article>") == "First post\nSecond post"


def test_deeply_nested_elements(spark):
    n = 5000
    nested = "<article>" + "<div>a" * n + "<aside>menu</aside>" + "b</div>" * n + "</article>"
    unclosed = "<article><p>Start" + "<div><aside>" * n + "menu"
    rows = [(1, "http://a.example/1", nested), (2, "http://a.example/2", unclosed), (3, "http://b.example/", "<ul><li>x" * n)]
    got = {r["page_id"]: r["text"] for r in wrappers.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "\n".join("a" * n + "b" * n), 2: "Start", 3: "\n".join("x" * n)}


def test_title_and_lead_beside_the_text_container_are_kept():
    page = "<div><ul><li>Home<li>About</ul><div class=page><h1>{0} title</h1>{1}<p class=lead>{0} lead</p><div class=text><p>{2}</p></div></div></div><p>Imprint</p>"
    one, two = page.format("One", "<h2>Only here</h2>", "long text " * 30), page.format("Two", "", "other words " * 30)
    assert page_text(one, two).split("\n") == ["One title", "Only here", "One lead", ("long text " * 30).strip()]
    assert page_text("<h1>Title</h1><p>" + "word " * 50 + "</p>").startswith("Title\nword")


def test_longest_conversation_stays(spark):
    # Chat turns made up for the test.
    logs = {1: ["hi", "hello"], 2: ["hi", "hello", "bye"], 3: ["hi", "hello", "bye"], 4: ["hi", "other"], 5: [None]}
    rows = [(c, n, "user" if n % 2 == 0 else "assistant", t) for c, turns in logs.items() for n, t in enumerate(turns)]
    got = {r["conv_id"]: r for r in conversations.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {2, 4, 5} and got[2]["n_logged"] == 2 and got[2]["n_turns"] == 3
    assert got[4]["chat"] == "<|user|>\nhi\n<|end|>\n<|assistant|>\nother\n<|end|>\n"


def test_near_duplicates_match_brute_force(spark, docs, empty):
    def shingle_set(text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if w]
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {r["doc_id"]: shingle_set(r["text"]) for r in docs.collect()}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = minhash.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert all((len(sets[r["doc_id"]]), root[r["doc_id"]]) == (r["n_shingles"], r["component_id"]) for r in got)
    assert minhash.near_duplicates(empty).count() == 0


def test_links_past_the_first_of_a_bucket(spark, tmp_path):
    # All documents share one bucket; each even one is linked with the next only.
    rows = [(i, numbered(1000 * (i // 2), 60) + (" end" if i % 2 else "")) for i in range(40)]
    pairs = spark.createDataFrame(rows, "doc_id long, text string")
    members = pairs.selectExpr("doc_id", "doc_id as root", "1L as bucket")
    links = minhash.links_between_components(pairs, members, str(tmp_path))
    assert {tuple(sorted(r)) for r in links.collect()} == {(i, i + 1) for i in range(0, 40, 2)}


def test_buckets_with_the_same_members_are_compared_once(spark, tmp_path, monkeypatch):
    compared, linked = spark.sparkContext.accumulator(0), minhash.linked_members

    def counted(block):
        compared.add(1)
        return linked(block)

    monkeypatch.setattr(minhash, "linked_members", counted)
    pairs = spark.createDataFrame([(i, numbered(0, 60) + f" end{i}") for i in range(4)], "doc_id long, text string")
    placed = [(i, i, bucket) for bucket, ids in enumerate([(0, 1), (0, 1), (0, 1), (1, 2, 3), (1, 2, 3)]) for i in ids]
    members = spark.createDataFrame(placed, "doc_id long, root long, bucket long")
    links = minhash.links_between_components(pairs, members, str(tmp_path)).collect()
    # Any two links join the last three.
    found = {tuple(sorted(r)) for r in links}
    assert (0, 1) in found and len(found - {(0, 1)}) == 2 and found <= {(0, 1), (1, 2), (1, 3), (2, 3)}
    assert compared.value == 2


def test_only_compared_texts_are_read_again(spark, no_broadcast):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    # The last 20 texts are ten pairs of near copies; different pairs share buckets, but are not similar enough.
    variants = [f"{numbered(0, 45, 'v')} {numbered(0, 14, f'pair{i // 2}-')} end{i}" for i in range(20)]
    texts = [numbered(1000 * i, 60) for i in range(40)] + variants
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = minhash.near_duplicates(table.withColumn("text", counted("text"))).collect()
    assert len(found) == 60 and len({r["component_id"] for r in found}) == 50
    assert read.value <= 120


def test_thousands_of_variants_of_one_text(spark, monkeypatch):
    # Most variants are a little too different from each other, some are similar enough.
    monkeypatch.setattr(minhash, "BLOCK_MEMBERS", 300)
    rng = np.random.default_rng(8)
    texts = []
    for _ in range(2500):
        words = np.array(numbered(0, 120).split())
        for place in rng.choice(120, rng.integers(2, 9), replace=False):
            words[place] = f"v{rng.integers(3)}"
        texts.append(words)
    grams = [[" ".join(t[i : i + 5]) for i in range(116)] for t in texts]
    column = {g: i for i, g in enumerate({g for row in grams for g in row})}
    held = np.zeros((len(texts), len(column)), np.float32)
    for row, mine in zip(held, grams):
        row[[column[g] for g in mine]] = 1
    n, common = held.sum(1), held @ held.T
    linked = 100 * common >= 75 * (n[:, None] + n[None] - common)
    root = np.arange(len(texts))
    for _ in range(50):
        root = np.where(linked, root[None], len(texts)).min(1)
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in minhash.near_duplicates(table).collect()}
    assert 100 < len(set(root.tolist())) < 2400
    assert found == dict(enumerate(root.tolist()))


def test_license_places(spark, docs):
    got = {r["doc_id"]: r for r in licenses.with_licenses(docs).collect()}
    assert (got[9]["base_labels"], got[9]["n_base"], got[9]["first_word"], got[9]["last_word"]) == ("apache-2,cc-by-nc,mit", 3, 1, 10)
    assert got[7]["labels"] == "" and got[7]["n_words"] == 0


def test_standard_license_headers_and_titles(spark):
    header = (
        "# {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2}General Public License as\n"
        "# published by the Free Software Foundation{3} either version {4} of the License, or (at your option) any later version."
    )
    notices = [
        ("gpl-3", header.format("This program", ":", "", ",", "3")),
        ("gpl-2", header.format("Foobar", ";", "", ";", "2")),
        ("lgpl", header.format("This library", ";", "Lesser ", ";", "2.1")),
        ("agpl-3", header.format("This program", ":", "Affero ", ",", "3")),
        ("gpl-2", "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
        ("gpl-3", "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n Copyright (C) 2007 Free Software Foundation, Inc."),
        ("gpl-2", "GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991"),
        ("lgpl", "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007"),
        ("agpl-3", "GNU AFFERO GENERAL PUBLIC LICENSE\n Version 3, 19 November 2007"),
        ("gpl-3", "Licensed under the GNU General Public License, version 3."),
        ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ]
    docs = spark.createDataFrame([(i, "Some words before. " + text + " And after.") for i, (_, text) in enumerate(notices)], "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in licenses.with_licenses(docs).collect()}
    assert [got[i] for i in range(len(notices))] == [label for label, _ in notices]


def test_shards_are_even_and_slots_gapless(spark, docs, empty):
    many = spark.range(3000).selectExpr("id as doc_id", "concat(id, repeat('ab ', int(id % 50))) as text").union(spark.range(3000, 9000).selectExpr("id", "repeat('same ', 6)"))
    shards = sharding.with_shard(many).groupBy("shard").agg({"text": "count"}).collect()
    assert len(shards) == sharding.SHARDS
    sizes = sharding.with_shard(many).selectExpr("shard", "octet_length(text) + 1 as size").groupBy("shard").sum("size").collect()
    total = [r["sum(size)"] for r in sizes]
    assert max(total) < 1.1 * min(total)
    slots = sharding.with_slot(many.selectExpr("doc_id", "0L as text_crc32", "int(doc_id % 3) as shard")).groupBy("shard").agg({"slot": "max", "*": "count"}).collect()
    assert all(r["max(slot)"] + 1 == r["count(1)"] for r in slots)
    assert sharding.with_shard(docs).count() == docs.count() and sharding.with_shard(empty).count() == 0


def test_mix_reaches_its_targets(spark, docs, empty):
    many = spark.range(4000).selectExpr("id as doc_id", "repeat('w ', int(id % 20) + 1) as text", "case when id < 3000 then 'a' when id < 3100 then 'b' when id < 3990 then null else 'c' end as source")
    rows = mixing.with_copies(many).selectExpr("source", "target", "(doc_id % 20 + 1) * copies as taken", "source_size").groupBy("source", "target", "source_size").sum("taken").collect()
    assert abs(sum(r["target"] for r in rows) - sum(r["source_size"] for r in rows)) < 1e-6 * 4000
    for r in rows:
        assert r["target"] <= 3 * r["source_size"] + 1e-6 and abs(r["sum(taken)"] - r["target"]) <= 20
    assert mixing.with_copies(docs).count() == docs.count() and mixing.with_copies(empty).count() == 0


def test_word_runs_are_keyed_after_they_are_exploded(spark, docs):
    length = 3
    ids = docs.select(F.when(F.col("doc_id") > 0, F.col("doc_id")).alias("doc_id"), "text")
    runs = word_runs(word_blocks(ids, [F.col("doc_id")], length - 1), length)
    picked = F.split(run_text(length), " ")
    spelled = runs.select("doc_id", (F.col("base") + F.col("offset")).alias("place"), run_text(length).alias("run"), (F.col("key") == run_key(picked, 0, length)).alias("keyed"))
    got = sorted((r["doc_id"] or 0, r["place"], r["run"], r["keyed"]) for r in spelled.collect())
    worded = [(r["doc_id"] or 0, r["w"]) for r in ids.select("doc_id", words_of(F.col("text")).alias("w")).collect()]
    assert got == sorted((doc, i, " ".join(w[i : i + length]), True) for doc, w in worded for i in range(len(w) - length + 1))
    # A key made inside the exploded array is interpreted, and the chunk is copied beside every run.
    plan = runs._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Generate" in line and "xxhash64" in line]


def test_benchmark_windows_of_all_lengths_are_found(spark, docs, monkeypatch):
    same = spark.createDataFrame([(None, "a " * 600), (1, "a " * 600), (1, "a " * 600), (1, "b a"), (2, ""), (3, None)], "doc_id long, text string")
    table = docs.select("doc_id", "text").union(same)
    texts = ["a a a a", "a " * 13, "a", "b a", "four words here", numbered(3, 15), "", None]
    items = spark.createDataFrame([(i or None, t) for i, t in enumerate(texts)], "item_id long, text string")
    known = lambda r: tuple(-1 if v is None else v for v in r)
    expected = []
    for doc_id, text in table.collect():
        words = (text or "").lower().split()
        for item_id, item in items.collect():
            wanted = (item or "").lower().split()
            length = min(len(wanted), 13)
            windows = {tuple(wanted[i : i + length]) for i in range(len(wanted) - length + 1)} if wanted else set()
            expected += [known((doc_id, i, length, item_id)) for i in range(len(words) - length + 1) if tuple(words[i : i + length]) in windows]
    for chars in (decontaminate.BROADCAST_CHARS, 500):
        monkeypatch.setattr(decontaminate, "BROADCAST_CHARS", chars)
        hits = decontaminate.benchmark_hits(table, items)
        assert sorted(map(known, hits.select("doc_id", "start", "length", "item_id").collect())) == sorted(expected)
        # A key made inside the exploded array is interpreted, and the chunk is copied beside every run.
        plan = hits._jdf.queryExecution().executedPlan().toString()
        assert not [line for line in plan.splitlines() if "Generate" in line and "xxhash64" in line]
