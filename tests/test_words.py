"""Word jobs and sentence emotions on small texts against plain Python.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from crawlens.operators import emotion, words

TEXTS = "crawl string, url string, text string"
LETTERS = re.compile(r"[^\W\d_]+")


def made_texts() -> list[tuple[str, str, str]]:
    rng = random.Random(4)
    vocabulary = ["Covid", "school", "vaccine", "écoles", "rules", "a1b", "travel", "x", "staff"]
    rows = [(c, f"u{n}", " ".join(rng.choice(vocabulary[: 4 + i]) for _ in range(rng.randrange(1, 30)))) for i, c in enumerate(["2020-10", "2020-16", "2021-04"]) for n in range(12) if rng.random() < 0.8]
    return [*rows, ("2021-04", "empty", ""), ("2020-10", "digits", "12 34")]


def words_of(text: str) -> list[str]:
    return [w.lower() for w in LETTERS.findall(text)]


def test_rising_words(spark):
    rows = made_texts()
    crawls = sorted({c for c, _, _ in rows})
    share = {c: {w: n / sum(x == c for x, _, _ in rows) for w, n in Counter(w for x, _, t in rows if x == c for w in set(words_of(t))).items()} for c in crawls}
    want = []
    for before, crawl in zip(crawls, crawls[1:]):
        risen = sorted((-round(s - share[before].get(w, 0), 6), w) for w, s in share[crawl].items() if round(s - share[before].get(w, 0), 6) > 0)
        want += [(crawl, w, n, pytest.approx(-rise)) for n, (rise, w) in enumerate(risen[:3], 1)]
    got = words.rising_words(spark.createDataFrame(rows, TEXTS), 3).orderBy("crawl", "position").collect()
    assert [(r.crawl, r.word, r.position, r.rise) for r in got] == want
    assert all(r.share == pytest.approx(share[r.crawl][r.word]) for r in got)


def test_revisions(spark):
    rows = [
        ("c1", "u", "Old headline \nsame words here covid"),
        ("c3", "u", "Old headline\r\nhere same WORDS covid covid"),
        ("c4", "u", "old headline\nhere"),
        ("c1", "v", "one"),
        ("c2", "v", "one"),
        ("c2", "w", "alone"),
        ("c1", "e", ""),
        ("c2", "e", ""),
    ]
    got = {(r.url, r.crawl): tuple(r)[2:6] for r in words.article_revisions(spark.createDataFrame(rows, TEXTS), ("covid",)).collect()}
    assert got == {("u", "c3"): ("c1", False, 1, 0), ("u", "c4"): ("c3", True, 0, 4), ("v", "c2"): ("c1", False, 0, 0), ("e", "c2"): ("c1", False, 0, 0)}


def test_search_scores(spark):
    rows = made_texts()
    index = words.word_index(spark.createDataFrame(rows, TEXTS))
    counts = {(c, u): Counter(words_of(t)) for c, u, t in rows}
    total = sum(sum(c.values()) for c in counts.values())
    requests = ["School rules school", "écoles", "unheard of", ""]
    want = {}
    for request in requests:
        scores = Counter()
        for word in set(words_of(request)):
            held = sum(word in c for c in counts.values())
            for page, c in counts.items():
                if word in c:
                    f, length = c[word], sum(c.values())
                    scores[page] += math.log(1 + (len(rows) - held + 0.5) / (held + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length * len(rows) / total)
        for n, (page, score) in enumerate(sorted(scores.items(), key=lambda x: (-round(x[1], 6), x[0]))[:5], 1):
            want[request, n] = (*page, pytest.approx(score))
    got = {(r.request, r.position): (r.crawl, r.url, r.score) for r in words.search(index, len(rows), total, requests, 5).collect()}
    assert got == want


def test_sentences_and_their_emotions(spark):
    joys = [(f"so happy and glad {n}", "joy") for n in range(30)] + [(f"so afraid and scared {n}", "fear") for n in range(30)]
    model = emotion.fit_emotion_classifier(spark.createDataFrame(joys, "text string, emotion string"))
    text = "Happy! 3.5 glad/happy days... \r\n12\n\tAFRAID? scared. Afraid!now"
    rows = emotion.sentence_emotions(model, spark.createDataFrame([("c", "u", text), ("c", "v", "")], TEXTS)).orderBy("sentence_no").collect()
    assert [(r.sentence_no, r.sentence, r.emotion) for r in rows] == [
        (1, "Happy!", "joy"), (2, "3.5 glad happy days...", "joy"), (3, "AFRAID?", "fear"), (4, "scared.", "fear"), (5, "Afraid!now", "fear"),
    ]
    for r in rows:
        assert sum(r.scores.values()) == pytest.approx(1) and max(r.scores, key=r.scores.get) == r.emotion
    none = emotion.sentence_emotions(None, spark.createDataFrame([("c", "u", "One. Two.")], TEXTS)).collect()
    assert [(r.sentence, r.emotion, r.scores) for r in none] == [("One.", None, None), ("Two.", None, None)]


def test_a_callers_model_labels_all_sentences_of_a_text_at_once(spark):
    def stub():
        return lambda texts: [([s.upper() for s in sentences], [len(s) / 10 for s in sentences]) for sentences in texts]

    rows = [(1, ["a", "bb"]), (2, []), (3, ["ccc"]), (4, None)]
    got = emotion.annotated_sentences(spark.createDataFrame(rows, "id int, sentences array<string>"), stub, batch_size=2).orderBy("id", "sentence_no").collect()
    assert [tuple(r) for r in got] == [(1, 1, "a", "A", 0.1), (1, 2, "bb", "BB", 0.2), (3, 1, "ccc", "CCC", 0.3)]
