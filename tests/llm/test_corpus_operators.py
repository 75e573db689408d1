"""Corpus operators against brute force, round trips and edge rows.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from crawlens.llm.components import connected_components
from crawlens.llm.fingerprints import edit_resistance
from crawlens.llm.licences import licences
from crawlens.llm.mixing import entropy_exponent, mix, repetition_exponent, tempered
from crawlens.llm.near_duplicates import near_duplicate_groups
from crawlens.llm.packing import best_fit_decreasing, pack
from crawlens.llm.page_text import page_text
from crawlens.llm.quality import fit_quality, quality_score
from crawlens.llm.sharding import shards
from crawlens.llm.toxicity import fit_toxicity, toxicity_score
from crawlens.llm.vector_search import top_products, whole_vectors

DOCS = "doc_id long, text string, source string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))


def odd_docs(spark):
    """Null, empty, blank, one-word, repeated and very long texts; a null id; a null source."""
    long_text = sentence(random.Random(1), 20_000)
    rows = [(1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, "word", "a"), (5, "same text here today again", "b"), (5, "same text here today again", "b"), (None, "no id", "b"), (8, long_text, "b")]
    return spark.createDataFrame(rows, DOCS)


# Sharding


def test_every_shard_fits_its_limit(spark):
    rng = random.Random(2)
    docs = spark.createDataFrame([(i, "x" * rng.choice([1, 50, 400]), "s") for i in range(2000)], DOCS)
    rows = shards(docs, F.octet_length("text"), 5_000).collect()
    assert len(rows) == 2000
    total = Counter()
    for r in rows:
        total[r.shard] += r.n_bytes
        assert len(r.shard) == r.depth
    assert all(n <= 5_000 for n in total.values())
    assert {(r.shard, r.shard_bytes) for r in rows} == set(total.items())
    names = sorted(total)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    # A shard is split only when its parent is over the limit.
    for name in names:
        assert sum(n for other, n in total.items() if other.startswith(name[:-1])) > 5_000


def test_a_row_over_the_limit_and_rows_of_one_id_are_parted(spark):
    docs = spark.createDataFrame([(1, "x" * 90, "s")] * 20 + [(2, "y" * 500, "s")], DOCS)
    rows = shards(docs, F.octet_length("text"), 200).collect()
    total, held = Counter(), Counter()
    for r in rows:
        total[r.shard] += r.n_bytes
        held[r.shard] += 1
    assert len(rows) == 21 and all(n <= 200 or held[s] == 1 for s, n in total.items())


# Near duplicates


def jaccard_components(texts: dict[int, str], words: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        w = text.lower().split()
        sets[i] = {tuple(w[j : j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in texts}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    texts = {}
    for base in range(12):
        words = sentence(rng, 150).split()
        for copy in range(6):
            changed = list(words)
            for _ in range(copy):
                changed[rng.randrange(150)] = "changed"
            texts[100 * copy + base] = " ".join(changed)
    docs = spark.createDataFrame([(i, t, "s") for i, t in texts.items()], DOCS)
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(docs, words=4).collect()}
    assert got == jaccard_components(texts, 4)


def test_near_duplicates_of_odd_rows(spark):
    rows = near_duplicate_groups(odd_docs(spark), words=4).collect()
    assert len(rows) == 8
    by_id = {r.doc_id: r for r in rows}
    assert by_id[1].n_shingles == by_id[2].n_shingles == by_id[3].n_shingles == 0
    assert all(by_id[i].component_id == i and by_id[i].kept for i in (1, 2, 3, 4, 8))
    assert by_id[4].n_shingles == 1 and by_id[5].n_shingles == 2


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {**{i: 1 for i in range(2, 61)}, 101: 100}


# Fingerprints


def test_fingerprints_survive_edits(spark):
    rng = random.Random(4)
    texts = {i: sentence(rng, 200) for i in range(0, 600, 3)}
    texts[600] = texts[597]
    rows = {r.doc_id: r for r in edit_resistance(spark.createDataFrame([(i, t, "s") for i, t in texts.items()], DOCS)).collect()}
    assert rows.keys() == texts.keys()
    order = sorted(texts, reverse=True)
    for doc, after in zip(order, order[1:] + order[:1]):
        text, cut = texts[doc], len(texts[doc]) // 3
        edited = text[: len(text) - cut] + texts[after][:cut]
        assert rows[doc].n_chars == len(text)
        assert rows[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[600].fingerprint == rows[597].fingerprint and rows[600].near_next == 1.0
    near = [r.near_edited for i, r in rows.items() if i != 600]
    assert min(near) > 0.15 and max(r.near_next for i, r in rows.items() if i != 600) < 0.1


@pytest.mark.parametrize("unusual", [False, True])
def test_fingerprints_within_a_large_group_of_copies(spark, unusual):
    rng = random.Random(10)
    words = sentence(rng, 200)
    copies = {i: f"{words} {sentence(rng, 1)}" if unusual else words for i in range(100, 160)}
    texts = copies | {i: sentence(rng, 200) for i in range(100)}
    rows = {r.doc_id: r for r in edit_resistance(spark.createDataFrame([(i, t, "s") for i, t in texts.items()], DOCS)).collect()}
    # The smallest copy is followed by another text; all others by a copy.
    assert min(rows[i].near_next for i in copies if i != 100) > 0.9
    assert rows[100].near_edited > 0.15 and rows[100].near_next < 0.1


def test_fingerprints_of_odd_rows(spark):
    rows = edit_resistance(odd_docs(spark)).collect()
    assert len(rows) == 8
    assert {r.fingerprint for r in rows if r.doc_id in (1, 2, 3)} == {""}
    assert len({r.fingerprint for r in rows if r.doc_id == 5}) == 1
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)


# Packing


def test_best_fit_takes_the_tightest_open_sequence():
    rng = np.random.default_rng(5)
    lengths = rng.integers(1, 101, 500)
    sequence, offset = best_fit_decreasing(lengths, 100)
    room, want = [], []
    for i in np.argsort(-lengths, kind="stable"):
        fits = [r for r in room if r >= lengths[i]]
        if fits:
            room[room.index(min(fits))] -= lengths[i]
        else:
            room.append(100 - lengths[i])
        want = room
    assert sequence.max() + 1 == len(want)
    filled = defaultdict(list)
    for s, o, n in zip(sequence, offset, lengths):
        filled[s].append((o, n))
    assert sorted(100 - sum(n for _, n in x) for x in filled.values()) == sorted(want)
    for pieces in filled.values():
        at = 0
        for o, n in sorted(pieces):
            assert o == at
            at += n


def test_pack_keeps_every_piece_and_takes_an_empty_table(spark):
    pieces = spark.createDataFrame([(i // 2, i % 2, 1 + 37 * i % 100) for i in range(300)], "doc_id long, piece int, length long")
    packed = pack(pieces, 100, sequences_per_group=20)
    assert packed.select("doc_id", "piece", "length").exceptAll(pieces).isEmpty() and packed.count() == 300
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 100").isEmpty()
    assert pack(pieces.limit(0), 100).count() == 0


# Vector search


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(400, 8)).round(3)
    vectors[7] = vectors[11]  # a tie
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [float("nan")] * 8), (902, [None] + [1.0] * 7), (903, [float("inf")] * 8)]
    packed = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    got = {(r.query, r["rank"]): (r.key, r.score) for r in top_products(packed, packed.where("key % 50 = 0"), 5).collect()}
    whole = np.floor(256 * vectors).astype("int64")
    want = {}
    for q in range(0, 400, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(400) if i != q)[:5]
        want |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(best)}
    assert got == want


# Mixing


def test_exponents_meet_their_targets():
    tokens = {"a": 1_000_000, "b": 10_000, "c": 100, "empty": 0}
    weights = tempered(tokens, repetition_exponent(tokens, 3.0))
    passes = [weights[s] / tokens[s] for s in "abc"]
    assert max(passes) / min(passes) == pytest.approx(3.0, rel=1e-6)
    weights = tempered(tokens, entropy_exponent(tokens, 0.8))
    assert -sum(w * math.log(w) for w in weights.values() if w) == pytest.approx(0.8, abs=1e-6)
    assert weights["empty"] == 0 and sum(weights.values()) == pytest.approx(1)


def test_mix_reaches_its_weights_and_keeps_every_document(spark):
    rows = [(i, "one two three four", "big" if i % 10 else "small") for i in range(20_000)]
    mixed = mix(spark.createDataFrame(rows, DOCS), most_passes=2.0)
    count = {r.source: (r.n, r.ids) for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("ids")).collect()}
    assert count["big"] == (18_000, 18_000) and count["small"][1] == 2_000
    assert count["small"][0] == pytest.approx(4_000, rel=0.02)
    first = mixed.where("mix_order < 0.25").groupBy("source").count().collect()
    share = {r.source: r["count"] for r in first}
    assert share["small"] / sum(share.values()) == pytest.approx(4 / 22, abs=0.03)


def test_mix_of_odd_rows(spark):
    docs = odd_docs(spark)
    first = mix(docs).where("mix_pass = 0").select(docs.columns)
    assert first.count() == 8 and docs.exceptAll(first).isEmpty()
    assert mix(docs.limit(0)).count() == 0


# Classifiers


def test_toxicity_finds_disguised_words_and_spares_clean_texts(spark):
    rng = random.Random(7)
    rows = [(f"{sentence(rng, 20)} grumblehead {sentence(rng, 20)}" if i % 3 == 0 else sentence(rng, 40), int(i % 3 == 0)) for i in range(600)]
    model = fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    tried = [("you grumblehead", 1), ("you GRUMBL3HE4D", 1), ("you grumblеhеad", 1), (sentence(rng, 50), 0), ("", 0), (None, 0)]
    scored = spark.createDataFrame(tried, "text string, toxic int").select("toxic", toxicity_score(F.col("text"), model).alias("score")).collect()
    assert all((r.score >= 0.7) == bool(r.toxic) for r in scored)


def test_quality_on_held_out_texts(spark):
    rng = random.Random(8)

    def example(good: int) -> str:
        text = sentence(rng, 60).capitalize() + "."
        return text if good else text.upper().replace(" ", "!! ")

    rows = [(example(i % 2), i % 2) for i in range(400)]
    model = fit_quality(spark.createDataFrame(rows[:300], "text string, label int"))
    held = spark.createDataFrame(rows[300:], "text string, label int").select("label", quality_score(F.col("text"), model).alias("score")).collect()
    assert sum((r.score >= 0.7) == bool(r.label) for r in held) >= 95
    odd = odd_docs(spark).select(quality_score(F.col("text"), model).alias("score")).collect()
    assert len(odd) == 8 and all(0 <= r.score <= 1 for r in odd)


def test_quality_reads_words_and_doubts_unknown_ones(spark):
    rng = random.Random(12)
    words = {1: ["river", "meadow", "valley", "harbour", "garden"], 0: ["casino", "jackpot", "winner", "lottery", "betting"]}

    def example(good: int) -> str:
        return " ".join(rng.choice(words[good]) for _ in range(60)).capitalize() + "."

    model = fit_quality(spark.createDataFrame([(example(i % 2), i % 2) for i in range(300)], "text string, label int"))
    held = pd.Series([example(i % 2) for i in range(100)])
    assert ((model.vote(held) >= 0.7) == [bool(i % 2) for i in range(100)]).all()
    letters_replaced = held[1::2].str.replace("[a-z]", "q", regex=True)
    assert (abs(model.vote(letters_replaced) - 0.5) < 0.2).all()


@pytest.mark.parametrize("fit,score", [(fit_quality, quality_score), (fit_toxicity, toxicity_score)])
def test_a_classifier_without_examples_is_undecided(spark, fit, score):
    model = fit(spark.createDataFrame([], "text string, label int"))
    assert {r.s for r in odd_docs(spark).select(score(F.col("text"), model).alias("s")).collect()} == {0.5}


# Licences


def test_licence_families_and_unknown_ones(spark):
    rng = random.Random(9)
    notices = {1: ("Released under the MIT License.", ["mit"]), 2: ("Licensed under the Apache License, Version 2.0.", ["apache"]), 3: ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"]), 4: ("This work is licensed under the Blue Harbour Accord.", ["unknown"])}
    rows = [(i, f"{sentence(rng, 9)}\n{n}\n{sentence(rng, 9)}", "s") for i, (n, _) in notices.items()]
    rows += [(i, "\n".join(sentence(rng, 8) for _ in range(5)), "s") for i in range(10, 60)] + [(90, None, "s"), (91, "", None)]
    got = {r.doc_id: r for r in licences(spark.createDataFrame(rows, DOCS)).collect()}
    assert {i: got[i].families for i in notices} == {i: f for i, (_, f) in notices.items()}
    assert all(got[i].lines == [1] for i in notices)
    assert all(r.families == [] and r.n_statements == 0 for i, r in got.items() if i >= 10)


def test_wrapped_notices_and_lines_that_name_two_licences(spark):
    rng = random.Random(11)
    gpl = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."
    notices = {1: (gpl, ["gpl"]), 2: ("Licensed under MIT or Apache-2.0.", ["apache", "mit"]), 3: (f"{sentence(rng, 70)} Released under the MIT License. {sentence(rng, 70)}", ["mit"])}
    notices[4] = ("Released under the MIT License.\nThis work is licensed under the Blue Harbour Accord.", ["mit", "unknown"])
    rows = [(i, f"{sentence(rng, 9)}\n\n{n}\n\n{sentence(rng, 9)}", "s") for i, (n, _) in notices.items()]
    rows += [(i, "\n".join(sentence(rng, 8) for _ in range(5)), "s") for i in range(10, 60)]
    got = {r.doc_id: r for r in licences(spark.createDataFrame(rows, DOCS)).collect()}
    assert {i: got[i].families for i in notices} == {i: f for i, (_, f) in notices.items()}
    assert [got[i].n_statements for i in notices] == [1, 1, 1, 2]


# Page text


def test_page_text_keeps_the_article_only(spark):
    article = ["The harbour office opened a new reading room for the public last week, and visitors came early.", "It holds twelve thousand maps &amp; charts, most of them drawn by hand over two hundred years."]
    html = "<html><head><title>T</title><script>var a = '<p>no</p>';</script></head><body><nav><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul></nav>" + "".join(f"<p>{p}</p>" for p in article) + "<footer><a href='/c'>Contact</a> <a href='/i'>Imprint</a></footer></body></html>"
    rows = spark.createDataFrame([(1, html), (2, None), (3, "")], "id long, html string").select("id", page_text(F.col("html")).alias("text")).collect()
    got = {r.id: r.text for r in rows}
    assert got == {1: " ".join(article).replace("&amp;", "&"), 2: "", 3: ""}


def test_page_text_keeps_short_article_parts_next_to_links(spark):
    article = ["Reading room opens", "The harbour office opened a new reading room for the public last week, and visitors came early.", "Entry is free."]
    byline, tags = "<p><a href='/a'>Ann Example</a></p>", "<ul><li><a href='/t/maps'>Maps</a></li><li><a href='/t/harbour'>Harbour</a></li></ul>"
    footer = "<footer><a href='/c'>Contact</a> <a href='/i'>Imprint</a></footer>"
    body = f"<h1>{article[0]}</h1>{byline}<p>{article[1]}</p><p>{article[2]}</p>"
    pages = [f"<body><article>{body}</article>{footer}</body>", f"<body><article>{body}{tags}</article>{footer}</body>", f"<body><main>{body}{footer}</main></body>"]
    rows = spark.createDataFrame([(page,) for page in pages], "html string").select(page_text(F.col("html")).alias("text")).collect()
    assert [r.text for r in rows] == [" ".join(article)] * 3


def test_page_text_finds_articles_inside_parts_that_look_like_side_parts(spark):
    article = ["Reading room opens", "The harbour office opened a new reading room for the public last week, and visitors came early.", "It holds twelve thousand maps and charts, most of them drawn by hand over two hundred years."]
    body = f"<article><h1>{article[0]}</h1><p>{article[1]}</p><p>{article[2]}</p></article>"
    side = "<div class='sidebar'><p>Our weekly letter tells you all about the harbour and its people.</p></div>"
    related = "<div><a href='/1'><h3>A ship that came back from the north after years</h3></a><a href='/2'><h3>How the old pier was built and who paid for it</h3></a></div>"
    pages = [f"<body><div class='layout sidebar-right'>{body}{side}</div></body>", f"<body><form>{body}{side}</form></body>", f"<body class='x'><div class='category-search'>{body}</div>{side}</body>", f"<body>{body}{related}</body>"]
    rows = spark.createDataFrame([(page,) for page in pages], "html string").select(page_text(F.col("html")).alias("text")).collect()
    assert [r.text for r in rows] == [" ".join(article)] * 4


def test_copies_are_packed_apart(spark):
    lengths, owners = np.array([40] * 6 + [30] * 6), np.array([1, 1, 1, 2, 2, 3, 4, 4, 5, 5, 6, 6])
    sequence, offset = best_fit_decreasing(lengths, 100, owners)
    assert len(set(zip(sequence, owners))) == len(lengths)
    for s in set(sequence):
        assert lengths[sequence == s].sum() <= 100


def test_labels_that_no_word_explains_leave_an_empty_lexicon(spark):
    rng = random.Random(11)
    rows = [(sentence(rng, 8), i % 4 == 0) for i in range(60)]
    model = fit_toxicity(spark.createDataFrame([(t, int(x)) for t, x in rows], "text string, label int"))
    assert not model.weights
    scores = spark.createDataFrame([("any text",), (None,)], "text string").select(toxicity_score(F.col("text"), model)).collect()
    assert all(abs(s[0] - 0.25) < 0.02 for s in scores)
