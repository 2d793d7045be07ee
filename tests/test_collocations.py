"""Phrase detection against a brute-force computation on a small made-up corpus."""

from __future__ import annotations

import math
from collections import Counter

from forumlens.operators.text import keywords_with_phrases

# Made-up comments: "prime minister" recurs, the other words are filler.
COMMENTS = (
    ["the prime minister spoke today"] * 12
    + ["Prime Minister said taxes rise"] * 4
    + ["taxes tax budget vote", "vote budget today", "minister of health", "prime time show"]
    + [f"filler{i} words{i} here{i}" for i in range(40)]
)
STOPS = ["the", "of", "said"]


def brute_force(comments, stops, threshold=30.0):
    stop = {s.lower() for s in stops}
    words = [c.split(" ") for c in comments]
    uni = Counter(w for ws in words for w in ws if w.lower() not in stop)
    # fuse case variants under the commonest spelling, then plurals into singulars
    by_low: dict[str, Counter] = {}
    for w, n in uni.items():
        by_low.setdefault(w.lower(), Counter())[w] += n
    fused = {low: (min(c, key=lambda s: (-c[s], s)), sum(c.values())) for low, c in by_low.items()}
    forms = {low: low for low in fused}
    for low in list(fused):
        if low.endswith("s") and not low.endswith("ss") and low[:-1] in fused:
            fused[low[:-1]] = (fused[low[:-1]][0], fused[low[:-1]][1] + fused[low][1])
            forms[low] = low[:-1]
            del fused[low]
    counts = {term: n for term, n in fused.values()}
    std = {low: fused[target][0] for low, target in forms.items()}
    total = sum(counts.values())
    pairs = Counter()
    for ws in words:
        for a, b in zip(ws, ws[1:]):
            if a.lower() not in stop and b.lower() not in stop:
                pairs[(a, b)] += 1
    by_pair_low: dict[str, Counter] = {}
    for (a, b), n in pairs.items():
        by_pair_low.setdefault(f"{a} {b}".lower(), Counter())[f"{a} {b}"] += n

    def ll(k, n, x):
        return k * math.log(max(x, 1e-10)) + (n - k) * math.log(max(1 - x, 1e-10))

    out = dict(counts)
    for low, c in by_pair_low.items():
        term = min(c, key=lambda s: (-c[s], s))
        c12 = sum(c.values())
        w1, w2 = std[term.split(" ")[0].lower()], std[term.split(" ")[1].lower()]
        c1, c2 = counts[w1], counts[w2]
        if total in (c1, c2):
            score = 0.0
        else:
            p, p1, p2 = c2 / total, c12 / c1, (c2 - c12) / (total - c1)
            score = -2 * (ll(c12, c1, p) + ll(c2 - c12, total - c1, p) - ll(c12, c1, p1) - ll(c2 - c12, total - c1, p2))
        if score > threshold:
            out[w1] -= c12
            out[w2] -= c12
            out[term] = c12
    return {t: n for t, n in out.items() if n > 0}


def test_phrases_match_brute_force(spark):
    rows = [(i, "p", "s", c.split(" ")) for i, c in enumerate(COMMENTS)]
    df = spark.createDataFrame(rows, "comment_id long, period string, sub string, words array<string>")
    got = {r.term: r.n for r in keywords_with_phrases(df, STOPS).collect()}
    want = brute_force(COMMENTS, STOPS)
    assert "prime minister" in got
    assert got == want
