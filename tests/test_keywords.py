"""Keyword extraction against a direct implementation, and keyword importance."""

from __future__ import annotations

import math
import re
from statistics import median

import pytest
import regex

from crawlens.operators import keywords as kw

STOP = ["the", "a", "of", "and", "is", "in", "to", "it"]

TEXTS = [
    "Vaccine news today. The vaccine rollout is fast and the Vaccine centre opened.\nNHS staff praise the rollout, staff say.",
    "Lockdown again. Lockdown rules change; people and shops adapt to Lockdown rules. 2021 figures: 42 cases.",
    "a b c",
]


def yake_best(text: str, stop: list[str]):
    """Direct implementation of the single-word scoring on the same tokens."""
    sentences = regex.split(r"(?<=[.!?])\s+|[\r\n]+", text)
    occ = []
    for sid, s in enumerate(sentences):
        for bid, block in enumerate(regex.split(r"[,;:()\[\]\"“”]", s)):
            toks = regex.findall(r"[\p{L}\p{N}]+(?:['’\-][\p{L}\p{N}]+)*", block)
            for pos, t in enumerate(toks):
                occ.append((sid, bid, pos, t, toks))

    def tag(t):
        if regex.fullmatch(r"[0-9]+(?:[.,][0-9]+)*", t):
            return "d"
        d = sum(c.isdigit() for c in t)
        a = sum(c.isalpha() for c in t)
        if (d and a) or (not d and not a):
            return "u"
        return "a" if t == t.upper() else "p"

    terms = {}
    for sid, bid, pos, t, toks in occ:
        st = terms.setdefault(t.lower(), {"tf": 0, "a": 0, "n": 0, "sids": set(), "L": [], "R": [], "first": None, "surface": None, "disc": False})
        st["tf"] += 1
        g = tag(t)
        st["disc"] |= g in "ud"
        if g == "a":
            st["a"] += 1
        if g == "p" and t[0].isupper() and not (pos == 0 and bid == 0):
            st["n"] += 1
        st["sids"].add(sid)
        if st["first"] is None:
            st["first"], st["surface"] = (sid, bid, pos), t
        if g not in "ud":
            if pos > 0 and tag(toks[pos - 1]) not in "ud":
                st["L"].append(toks[pos - 1].lower())
            if pos + 1 < len(toks) and tag(toks[pos + 1]) not in "ud":
                st["R"].append(toks[pos + 1].lower())
    isstop = {k: (k in stop or len(regex.sub(r"[^\p{L}\p{N}]", "", k)) < 3) for k in terms}
    valid = [v["tf"] for k, v in terms.items() if not isstop[k]]
    if not valid:
        return None
    mean = sum(valid) / len(valid)
    std = math.sqrt(sum((x - mean) ** 2 for x in valid) / len(valid))
    max_tf = max(v["tf"] for v in terms.values())
    best = None
    for k, v in terms.items():
        if isstop[k] or v["disc"]:
            continue
        tf = v["tf"]
        pwl = len(set(v["L"])) / len(v["L"]) if v["L"] else 0.0
        pwr = len(set(v["R"])) / len(v["R"]) if v["R"] else 0.0
        rel = 1 + (pwl + pwr) * tf / max_tf
        freq = tf / (mean + std)
        spread = len(v["sids"]) / len(sentences)
        case = max(v["a"], v["n"]) / (1 + math.log(tf))
        pos = math.log(math.log(3 + median(sorted(v["sids"]))))
        h = rel * pos / (case + freq / rel + spread / rel)
        score = h / (tf * (1 + h))
        cand = (score, v["first"], v["surface"])
        if best is None or cand[:2] < best[:2]:
            best = cand
    return best[2] if best else None


def test_keywords_match_direct_implementation(spark):
    df = spark.createDataFrame([("c", f"u{i}", t) for i, t in enumerate(TEXTS)], "crawl string, url string, text string")
    got = {r.url: r.keywords for r in kw.extract_keywords(df, STOP).collect()}
    want = {f"u{i}": yake_best(t, STOP) for i, t in enumerate(TEXTS)}
    want = {k: v for k, v in want.items() if v is not None}
    assert got == want


def test_importance_top_and_cloud(spark):
    keywords = spark.createDataFrame(
        [("c", "p1", "Covid"), ("c", "p2", "covid"), ("c", "p3", "Lockdown"), ("c", "p4", None), ("d", "q1", "zero")],
        "crawl string, url string, keywords string",
    )
    freq = spark.createDataFrame(
        [("c", "p1", 0.2), ("c", "p2", 0.3), ("c", "p3", 0.5), ("c", "p4", 0.9), ("d", "q1", 0.0)],
        "crawl string, url string, word_frequency double",
    )
    counts = {(r.crawl, r.keywords): r.importance for r in kw.keyword_counts(keywords).collect()}
    assert counts == {("c", "covid"): 2, ("c", "lockdown"): 1, ("d", "zero"): 1}
    top = sorted((r.crawl, r.name, r.value, r.url) for r in kw.top_keywords(keywords, freq, k=1).collect())
    assert top == [("c", "covid", pytest.approx(0.5), "p2"), ("d", "zero", 0.0, "q1")]
    cloud = {(r.crawl, r.keywords): (r.weight, r.position) for r in kw.cloud_weights(keywords, freq).collect()}
    assert cloud[("c", "lockdown")] == (pytest.approx(1.0), 2) and cloud[("d", "zero")] == (None, 1)
    maps = {r.crawl: r.weights for r in kw.keyword_map(kw.top_keywords(keywords, freq)).collect()}
    assert maps["c"] == {"covid": pytest.approx(0.5), "lockdown": pytest.approx(0.5)}
    trend = {r.keywords: (r.n_crawls, r.first_crawl, r.last_crawl) for r in kw.keyword_trend(kw.top_keywords(keywords, freq)).collect()}
    assert trend["covid"] == (1, "c", "c")


def _host(url):
    m = re.match(r"(?i)^https?://([^/?#]*)", url)
    return re.sub(r":[0-9]*$", "", re.sub(r"^.*@", "", m.group(1))).lower() if m else None


def test_keyword_host_leaders_match_python(spark):
    kw_rows = [
        ("c1", "http://A.uk/1", "Covid"),
        ("c1", "http://a.uk/2", "covid"),
        ("c1", "https://b.uk:8080/1", "covid"),
        ("c1", "http://b.uk/2", "masks"),
        ("c1", "http://c.uk/1", "masks"),
        ("c1", "ftp://d.uk/1", "masks"),
        ("c1", "http://e.uk/1", "rare"),
        ("c1", "http://f.uk/1", None),
        ("c1", "http://g.uk/1", "unscored"),
        ("c2", "http://b.uk/3", "covid"),
        ("c2", "http://a.uk/3", "covid"),
        ("c2", "http://x.uk/1", "zero"),
    ]
    tf_rows = [
        ("c1", "http://A.uk/1", 0.25),
        ("c1", "http://a.uk/2", 0.25),
        ("c1", "https://b.uk:8080/1", 0.5),
        ("c1", "http://b.uk/2", 0.3),
        ("c1", "http://c.uk/1", 0.3),
        ("c1", "ftp://d.uk/1", 0.9),
        ("c1", "http://e.uk/1", 0.01),
        ("c1", "http://f.uk/1", 0.7),
        ("c2", "http://b.uk/3", 0.2),
        ("c2", "http://a.uk/3", 0.4),
        ("c2", "http://x.uk/1", 0.0),
    ]
    k = 2
    got = {
        (r.keywords, r.url_host_name): (r.crawls_led, r.first_crawl, r.last_crawl, round(r.led_importance, 9), None if r.mean_share is None else round(r.mean_share, 9))
        for r in kw.keyword_host_leaders(
            spark.createDataFrame(kw_rows, "crawl string, url string, keywords string"),
            spark.createDataFrame(tf_rows, "crawl string, url string, word_frequency double"),
            k=k,
        ).collect()
    }
    tf = {(c, u): f for c, u, f in tf_rows}
    pages = [(c, u, w.lower(), tf[(c, u)]) for c, u, w in kw_rows if w is not None and (c, u) in tf]
    leads = {}
    for crawl in {p[0] for p in pages}:
        importance = {}
        for c, _, w, f in pages:
            if c == crawl:
                importance[w] = importance.get(w, 0.0) + f
        top = sorted(importance, key=lambda w: (-importance[w], w))[:k]
        for w in top:
            hosts = {}
            for c, u, pw, f in pages:
                if c == crawl and pw == w and _host(u) is not None:
                    hosts[_host(u)] = hosts.get(_host(u), 0.0) + f
            if hosts:
                lead = sorted(hosts, key=lambda h: (-hosts[h], h))[0]
                total = sum(hosts.values())
                leads.setdefault((w, lead), []).append((crawl, hosts[lead], hosts[lead] / total if total else None))
    want = {}
    for key, led in leads.items():
        shares = [s for _, _, s in led if s is not None]
        want[key] = (
            len(led),
            min(c for c, _, _ in led),
            max(c for c, _, _ in led),
            round(sum(i for _, i, _ in led), 9),
            round(sum(shares) / len(shares), 9) if shares else None,
        )
    assert got == want
    # a tie in c1's "masks" (b.uk and c.uk, 0.3 each) goes to the smaller host name
    assert ("masks", "b.uk") in got and ("masks", "c.uk") not in got
