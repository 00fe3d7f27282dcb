"""Periodic runs, spelling variants and host rules against brute force, on small
texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from tillroll.llm.host_rules import judge_by_host, text_counts
from tillroll.llm.periodic_runs import collapsed, periodic_runs, runs_of_texts
from tillroll.llm.queries import run_summary
from tillroll.llm.spelling import near_words, spelling_variants, word_counts

ODD = [None, "", "  \n\t ", "one", " ", "a a a a a a"]


def slow_runs(w):
    found = []
    for p in range(1, len(w) // 4 + 1):
        i = 0
        while i + p < len(w):
            j = i
            while j + p < len(w) and w[j] == w[j + p]:
                j += 1
            n = j - i + p
            shorter = any(all(w[k] == w[k + q] for k in range(i, i + n - q)) for q in range(1, p))
            if j > i and n >= max(6, 4 * p) and not shorter:
                found.append((i, n, p))
            i = j + 1
    return sorted(found)


def looping_words(rnd):
    words = []
    while len(words) < rnd.randint(1, 160):
        unit = [rnd.choice("abc") for _ in range(rnd.choice((1, 2, 3, 5, 8, 13, 21)))]
        words += (unit * 9)[: rnd.randint(1, len(unit) * 6 + 2)]
    return words


def test_runs_equal_those_found_by_trying_every_period():
    rnd = random.Random(5)
    texts = [[w.encode() for w in looping_words(rnd)] for _ in range(400)] + [[]]
    assert runs_of_texts(texts) == [slow_runs(t) for t in texts]
    assert sum(len(slow_runs(t)) for t in texts) > 300


def test_nested_runs_collapse_to_their_first_periods():
    unit = ["a", "b", "a", "b", "a", "b", "a", "b", "c"]
    words = [w.encode() for w in ["x", *unit * 5, "y"]]
    runs = runs_of_texts([words])[0]
    assert (1, 45, 9) in runs and (1, 8, 2) in runs
    assert collapsed(words, runs) == b"x a b c y"


def test_run_summaries_of_odd_and_long_texts(spark):
    long = " ".join(f"w{i % 5000}" for i in range(40_000))
    docs = spark.createDataFrame(list(enumerate([*ODD, long, "b b b b b b x c d c d c d c d c d c d"])), "doc_id long, text string")
    got = {r.doc_id: r for r in run_summary(docs).collect()}
    assert [got[i].n_runs for i in range(8)] == [0, 0, 0, 0, 0, 1, 1, 2]
    assert got[0].start is None and got[0].exponent_milli is None and got[0].runs_sha256 == got[1].runs_sha256
    assert (got[6].start, got[6].length, got[6].period, got[6].exponent_milli) == (0, 40_000, 5000, 8000)
    # Equal exponents: the first run counts.
    assert (got[7].start, got[7].period, got[7].exponent_milli) == (0, 1, 6000)
    assert periodic_runs(docs.selectExpr("*", "1 as Runs", "2 as other")).columns == ["doc_id", "text", "runs", "other", "collapsed"]
    assert periodic_runs(docs.limit(0)).count() == 0


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_near_words_equal_comparing_all(spark):
    rnd = random.Random(3)
    words = {"".join(rnd.choice("aabé") for _ in range(rnd.randint(5, 8))) for _ in range(500)} | {"aaaaaaaaa", "aaaaaaaaaa", "zzzzz"}
    got = {(r.a, r.b) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_forms_lead_to_the_most_frequent_spelling(spark):
    texts = ["separate " * 40 + "Separat " * 9 + "seperat " * 4 + "sepera " * 2, "SEPERATÉ separat", None, "", "lonely lonely lonely four four four",
             "tiead " * 8 + "tieab " * 8 + "tieac " * 4]
    words = word_counts(spark.createDataFrame([(t,) for t in texts], "text string"))
    got = {r.word: tuple(r)[1:] for r in spelling_variants(words).collect()}
    assert got == {
        "separate": (None, "separate", 40, 1, None), "separat": ("separate", "separate", 10, 2, 40),
        "seperat": ("separat", "separate", 4, 1, 10), "lonely": (None, "lonely", 3, 0, None),
        "tiead": (None, "tiead", 8, 2, None), "tieab": (None, "tieab", 8, 2, None), "tieac": ("tieab", "tieab", 4, 2, 8)}
    assert spelling_variants(words.limit(0)).count() == 0


def slow_counts(text):
    words = (text or "").encode().split()
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(again))


def test_counts_equal_counting_one_by_one():
    rnd = random.Random(1)
    texts = ["".join(rnd.choice(["a", "b", "é", "#", " ", " ", "\n", " "]) for _ in range(rnd.randint(0, 90))) for _ in range(300)]
    for t in [*ODD, *texts]:
        assert text_counts(t) == slow_counts(t), t


def test_hosts_that_often_fail_are_blocked_and_small_ones_shrink(spark):
    good = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    rows = [(i, "good", good) for i in range(60)] + [(100 + i, "bad", good if i % 5 == 0 else good + " $$$$$$$$$$$$") for i in range(60)]
    rows += [(200, "small", good + " ########"), (201, "good", "short"), (202, None, good), (203, "good", None), (203, "good", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "'x' as Kept", "1 as n", "2 as host")
    out = judge_by_host(docs)
    assert out.columns[:6] == ["doc_id", "source", "text", "kept", "n", "host"]
    got = {r.doc_id: r for r in out.collect()}
    assert out.count() == len(rows)
    assert all(got[i].kept for i in range(60)) and got[202].kept
    assert not any(got[100 + i].kept for i in range(60)) and got[100].host_blocked and got[100]["failed"] == []
    assert not got[200].kept and not got[200].host_blocked
    assert got[201].base_failed and got[203].base_failed and not got[203].kept
    assert judge_by_host(docs.limit(0)).count() == 0
