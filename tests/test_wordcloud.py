"""Word-cloud weights against a direct Python reading of the cloud's rules."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from postpulse.operators import wordcloud

TOKEN = re.compile(r"\w[\w']*")


def python_terms(texts, stop):
    counts = Counter()
    for text in texts:
        for tok in TOKEN.findall(text or ""):
            tok = re.sub(r"'[sS]$", "", tok)
            if not tok or tok.isdigit() or tok.lower() in stop:
                continue
            counts[tok] += 1
    lowers = {t.lower() for t in counts}
    folded = Counter()
    for tok, n in counts.items():
        lw = tok.lower()
        if lw.endswith("s") and not lw.endswith("ss") and lw[:-1] in lowers:
            tok = tok[:-1]
        folded[tok] += n
    groups = {}
    for tok, n in folded.items():
        groups.setdefault(tok.lower(), []).append((tok, n))
    terms = {}
    for variants in groups.values():
        best = sorted(variants, key=lambda v: (-v[1], v[0]))[0][0]
        terms[best] = sum(n for _, n in variants)
    top = sorted(terms.items(), key=lambda kv: (-kv[1], kv[0]))[:200]
    largest = top[0][1]
    return [(t, n, n / largest) for t, n in top]


# Made-up posts exercising case variants, plurals, possessives, digits and stop words.
TEXTS = [
    "Apes love bananas. The ape's banana is GREAT! Apes apes APES 2024 1000",
    "Banana bananas Bananas stocks Stock stock's glass glasses class classes",
    "the rocket rockets to the moon; Moon MOON moon's rocket",
    None,
    "",
]


def test_cloud_terms_match_python(spark):
    stop = {"the", "is", "to"}
    df = spark.createDataFrame([(t,) for t in TEXTS], "post_text string")
    stop_df = spark.createDataFrame([(w,) for w in stop], "word string")
    got = [(r["term"], r["frequency"], round(r["weight"], 9)) for r in wordcloud.cloud_terms(df, "post_text", stop_df).collect()]
    want = [(t, n, round(w, 9)) for t, n, w in python_terms(TEXTS, stop)]
    assert sorted(got) == sorted(want)


def python_llr(c12, c1, c2, n):
    """Twice the sum of observed * ln(observed / expected) over the four cells of the pair's table."""
    if n <= c1 or n <= c2:
        return 0.0
    cells = [
        (c12, c1 * c2), (c1 - c12, c1 * (n - c2)), (c2 - c12, (n - c1) * c2), (n - c1 - c2 + c12, (n - c1) * (n - c2))
    ]
    return 2 * sum(o * math.log(o * n / e) for o, e in cells if o)


def test_llr_score_of_worked_examples(spark):
    from pyspark.sql import functions as F

    # 3 ln 15 + 2 ln(2/4.8) + 1 ln(1/3.8) + 94 ln(94/91.2), doubled; two words that only occur together; no other words.
    cases = {(3, 5, 4, 100): 15.7615, (1, 1, 1, 2): 4 * math.log(2), (2, 7, 3, 7): 0.0, (2, 4, 5, 10): 0.0}
    df = spark.createDataFrame(list(cases), "c long, a long, b long, n long")
    got = [r[0] for r in df.select(wordcloud.llr_score(F.col("c"), F.col("a"), F.col("b"), F.col("n"))).collect()]
    assert got == pytest.approx(list(cases.values()), abs=1e-3)


def test_phrases_take_counts_from_words(spark):
    texts = ["diamond hands " * 30 + "paper", "diamond dogs", "paper hands"] * 3
    df = spark.createDataFrame([(t,) for t in texts], "post_text string")
    stop_df = spark.createDataFrame([("the",)], "word string")
    weights = {r["term"]: r["frequency"] for r in wordcloud.cloud_weights(df, "post_text", stop_df).collect()}
    pairs = {r["phrase"]: r for r in wordcloud.collocations(df, "post_text", stop_df).collect()}
    assert pairs["diamond hands"]["is_phrase"]
    assert weights["diamond hands"] == pairs["diamond hands"]["count"]
    taken = sum(
        r["count"] * ((r["first"] == "diamond") + (r["second"] == "diamond")) for r in pairs.values() if r["is_phrase"]
    )
    left = 93 - taken
    assert weights.get("diamond", 0) == (left if left > 0 else 0)


def python_fuse(counts):
    """Plural and case folding as the cloud defines it; returns (terms, standard form)."""
    lowers = {t.lower() for t in counts}
    folded, origin = Counter(), {}
    for tok, n in counts.items():
        lw = tok.lower()
        target, target_lower = tok, lw
        if lw.endswith("s") and not lw.endswith("ss") and lw[:-1] in lowers:
            target, target_lower = tok[:-1], lw[:-1]
        folded[(target_lower, target)] += n
        origin[lw] = target_lower
    best = {}
    for (lw, tok), n in folded.items():
        cur = best.get(lw)
        if cur is None or (-n, tok) < (-cur[1], cur[0]):
            best[lw] = (tok, n)
    freq = Counter()
    for (lw, _), n in folded.items():
        freq[best[lw][0]] += n
    standard = {orig: best[lw][0] for orig, lw in origin.items()}
    return freq, standard


def python_collocations(texts, stop):
    unigrams, bigrams = Counter(), Counter()
    for text in texts:
        toks = [re.sub(r"'[sS]$", "", t) for t in TOKEN.findall(text or "")]
        toks = [t for t in toks if t and not t.isdigit()]
        unigrams.update(t for t in toks if t.lower() not in stop)
        bigrams.update(
            f"{a} {b}" for a, b in zip(toks, toks[1:]) if a.lower() not in stop and b.lower() not in stop
        )
    words, standard = python_fuse(unigrams)
    pairs, _ = python_fuse(bigrams)
    total = sum(unigrams.values())
    out = {}
    for phrase, c in pairs.items():
        l1, l2 = (w.lower() for w in phrase.split(" ", 1))
        first, second = standard[l1], standard[l2]
        out[phrase] = (first, second, c, python_llr(c, words[first], words[second], total))
    return out


def test_collocation_scores_match_python(spark):
    # Made-up posts with repeated phrases, case variants and plurals.
    texts = [
        "Diamond hands forever. diamond hands! Paper hands sell, diamond Hands hold",
        "to the moon to the moon, rocket rockets Rocket moon landing",
        "short squeeze short squeezes SHORT squeeze incoming",
    ] * 4
    stop = {"the", "to"}
    df = spark.createDataFrame([(t,) for t in texts], "post_text string")
    stop_df = spark.createDataFrame([(w,) for w in stop], "word string")
    got = {
        r["phrase"]: (r["first"], r["second"], r["count"], r["score"])
        for r in wordcloud.collocations(df, "post_text", stop_df).collect()
    }
    want = python_collocations(texts, stop)
    assert set(got) == set(want)
    for phrase, (first, second, count, score) in want.items():
        g = got[phrase]
        assert g[:3] == (first, second, count), phrase
        assert math.isclose(g[3], score, rel_tol=1e-9, abs_tol=1e-9), phrase


def python_weights(texts, stop, max_words=200):
    unigrams = Counter()
    for text in texts:
        toks = [re.sub(r"'[sS]$", "", t) for t in TOKEN.findall(text or "")]
        unigrams.update(t for t in toks if t and not t.isdigit() and t.lower() not in stop)
    words, _ = python_fuse(unigrams)
    counts = Counter(words)
    for phrase, (first, second, c, score) in python_collocations(texts, stop).items():
        if score > 30:
            counts[first] -= c
            counts[second] -= c
            counts[phrase] = c
    kept = sorted(((t, n) for t, n in counts.items() if n > 0), key=lambda kv: (-kv[1], kv[0]))[:max_words]
    largest = kept[0][1]
    return [(t, n, round(n / largest, 9)) for t, n in kept]


def test_cloud_weights_match_python(spark):
    # Made-up posts: one strong phrase, a weaker one, plurals and stop words.
    texts = ["diamond hands to the moon " * 20, "paper hands sell the top", "Moon rockets and rocket fuel"] * 5
    stop = {"the", "to", "and"}
    df = spark.createDataFrame([(t,) for t in texts], "post_text string")
    stop_df = spark.createDataFrame([(w,) for w in stop], "word string")
    got = sorted((r["term"], r["frequency"], round(r["weight"], 9)) for r in wordcloud.cloud_weights(df, "post_text", stop_df).collect())
    assert got == sorted(python_weights(texts, stop))
