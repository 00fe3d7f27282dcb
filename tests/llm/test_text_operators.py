"""The text operators against brute force, on small tables made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex

from tillroll.llm import near_dedup, repeated_passages, token_counts, vector_search
from tillroll.llm.decontamination import mark_leaks
from tillroll.llm.line_dedup import drop_repeated_lines
from tillroll.llm.line_quality import fit_quality, quality_score
from tillroll.llm.mixing import mix_sources, poisson_count
from tillroll.llm.page_text import main_text, page_blocks
from tillroll.llm.url_rules import judge_urls

DOCS = "doc_id long, text string, source string"
WORDS = [f"{a}{b}" for a in "bcdfgklmnprst" for b in ("a", "e", "io", "un", "ar")]


def prose(seed, n):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) for _ in range(n))


def docs_of(spark, texts, first=1):
    return spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts, first)], DOCS)


ODD = [None, "", "   ", "\n\n", "é" * 30, "x"]


def test_lines_in_three_documents_stay_in_the_last(spark):
    line = "A line that many documents share"
    rows = [(1, f"own\n {line.upper()} \n{line}", "a"), (2, line, "a"), (2, line, "a"), (3, f"{line}\nend", None),
            (None, f"{line}\nno id", "a"), (4, None, "a"), (5, "", "a"), (6, "short\nshort", "a")]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "7 as gone", "8 as n_lines")
    out = drop_repeated_lines(docs)
    assert out.columns == ["doc_id", "text", "source", "gone", "n_lines", "n_dropped"]
    got = sorted((r.doc_id or 0, r.text, r.n_lines, r.n_dropped) for r in out.collect())
    assert got == [(0, "no id", 2, 1), (1, "own", 3, 2), (2, "", 1, 1), (2, "", 1, 1), (3, f"{line}\nend", 2, 0),
                   (4, "", 1, 0), (5, "", 1, 0), (6, "short\nshort", 2, 0)]
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_lines_equal_counting_them_one_by_one(spark):
    rng = np.random.default_rng(5)
    pool = [f"  Line {i} that several texts have {'x' * (i % 7)}" for i in range(60)]
    texts = ["\n".join([pool[0]] * 2 + [pool[min(int(rng.exponential(12)), 59)].swapcase() for _ in range(rng.integers(0, 9))]) for _ in range(150)]
    texts += [*ODD, texts[0]]
    key = [[x.strip(" \t\n\v\f\r").lower() for x in (t or "").split("\n")] for t in texts]
    holders = {k: [i for i, lines in enumerate(key) if k in lines] for lines in key for k in lines if len(k) >= 20}
    for r in drop_repeated_lines(docs_of(spark, texts, 0)).collect():
        lines, i = (texts[r.doc_id] or "").split("\n"), r.doc_id
        kept = [x for x, k in zip(lines, key[i], strict=True) if len(holders.get(k, [])) < 3 or holders[k][-1] == i]
        assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_longest_rule_wins_and_block_wins_ties(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.a.com", "/x/", "allow"),
                                   ("b.a.com", "/x/", "block"), ("org", "/p", "block")], "host string, path string, verdict string")
    urls = {"http://A.com/x/1?q": ("a.com", "/x/1", "a.com/x/", "block"), "http://c.b.a.com/x/": ("c.b.a.com", "/x/", "b.a.com/x/", "block"),
            "http://a.com": ("a.com", "", None, "allow"), "https://ba.com/y#z": ("ba.com", "/y", "com/", "allow"),
            "http://o.org/p": ("o.org", "/p", "org/p", "block"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow")}
    got = judge_urls(spark.createDataFrame([(u,) for u in [*urls, None]], "url string"), rules).collect()
    assert len(got) == len(urls) + 1
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == urls


def test_poisson_counts_invert_the_distribution(spark):
    from pyspark.sql import functions as F

    rows = [(rate, u) for rate in (0.0, 0.3, 2.0, 40.0, 900.0) for u in (1e-9, 0.2, 0.5, 0.999)]
    df = spark.createDataFrame(rows, "rate double, u double").withColumn("n", poisson_count(F.col("rate"), F.col("u")))
    for r in df.collect():
        n, log_p, below = 0, -r.rate, np.exp(-r.rate)
        while r.rate and below < r.u:
            n += 1
            log_p += np.log(r.rate) - np.log(n)
            below += np.exp(log_p)
        assert r.n == n, r


def test_mix_meets_the_weights(spark):
    rows = [(i, "word " * 20, "big" if i % 4 else None) for i in range(6000)]
    docs = spark.createDataFrame(rows, DOCS)
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0), ("absent", 5.0)], "source string, weight double")
    counts = Counter(r.source for r in mix_sources(docs, weights).select("source").collect())
    assert counts["big"] == pytest.approx(3000, rel=0.08) and counts[None] == pytest.approx(3000, rel=0.08)
    assert mix_sources(docs.limit(0)).count() == 0


def test_leaks_are_found_exact_and_edited(spark):
    item = prose(1, 40).split()
    edited = item.copy()
    edited[7], edited[21] = "changed", "too"
    del edited[30]
    texts = [prose(2, 300) + " " + " ".join(item).upper().replace(" ", ", ") + "! " + prose(3, 50), " ".join(edited),
             " ".join(item[:20]), prose(4, 500), *ODD]
    benchmark = spark.createDataFrame([(9, " ".join(item)), (9, " ".join(item)), (8, "ba be"), (7, None), (None, "x y z")], "item_id long, text string")
    got = {r.doc_id: r.leaks for r in mark_leaks(docs_of(spark, texts), benchmark).collect()}
    assert [(x.item_id, x.similarity, x.start_word, x.end_word) for x in got[1]] == [(9, 1.0, 300, 340)]
    assert [x.item_id for x in got[2]] == [9] and got[2][0].similarity == pytest.approx(37 / 40)
    assert not any(got[i] for i in range(3, len(texts) + 1))
    blocks = mark_leaks(docs_of(spark, texts[:2]), benchmark, block=1)
    assert sorted(len(r.leaks) for r in blocks.collect()) == [1, 1]


def test_leaks_with_a_fifth_of_their_words_changed_are_found(spark):
    # Also where the edits stand beside an end, and in items of five words.
    changed = {5: [[2], [1], [3]], 20: [[1, 9, 18], [1, 2, 17, 18], [0, 1, 18, 19]], 40: [[1, 2, 3, 4, 35, 36, 37, 38]]}
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in changed}
    cases = [(n, places) for n, edits in changed.items() for places in edits]
    texts = [" ".join([prose(1, 30), *("new" if i in places else w for i, w in enumerate(items[n])), prose(2, 30)]) for n, places in cases]
    texts += [" ".join("new" if i in (1, 5, 9, 13, 18) else w for i, w in enumerate(items[20]))]
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    got = {r.doc_id: [tuple(x) for x in r.leaks] for r in mark_leaks(docs_of(spark, texts, 0), benchmark).collect()}
    for k, (n, places) in enumerate(cases):
        kept = [i for i in range(n) if i not in places]
        assert got[k] == [(n, pytest.approx(len(kept) / n), 30 + kept[0], 31 + kept[-1])], places
    assert got[len(cases)] == []


def test_quality_tells_prose_from_noise_on_unseen_documents(spark):
    from pyspark.sql import functions as F

    noise = lambda i: "\n".join(" | ".join(prose(i * 9 + k, 8).split()).upper() for k in range(4))
    text = lambda i: noise(i) if i % 3 == 0 else "\n".join(prose(i * 9 + k, 12).capitalize() + "." for k in range(4))
    docs = docs_of(spark, [text(i) for i in range(240)] + ODD, 0)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(120)] + [(1, None), (None, 1)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    got = {r.doc_id: r.s for r in docs.select("doc_id", quality_score(F.col("text"), model).alias("s")).collect()}
    assert all((got[i] >= 0.7) == (i % 3 > 0) for i in range(120, 240))
    assert all(0 <= s <= 1 for s in got.values())


def near_components(rows, size=4, percent=80):
    sets = {}
    for i, t in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    parent = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((parent[a], parent[b]))
                parent = {k: low if v == high else v for k, v in parent.items()}
    return {i: (len(sets[i]), parent[i]) for i in sets}


def test_near_duplicates_match_all_pairs(spark):
    rnd, texts = random.Random(5), list(ODD)
    for g in range(12):
        base = prose(g, rnd.choice([3, 12, 60, 150])).split()
        for _ in range(8):
            copy = base.copy()
            for _ in range(rnd.randint(0, len(base) // 25 + 1)):
                copy[rnd.randrange(len(copy))] = rnd.choice(WORDS)
            texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    got = near_dedup.near_duplicates(docs_of(spark, texts, 0), shingle_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == near_components(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_edited_copies_are_first_compared_with_their_source(spark):
    # Made up: 40 sets share a bucket, and set 17 meets most others in all of its buckets.
    rows = [(i, i, 0, 118 if i == 17 else 42, i) for i in range(40)]
    members = spark.createDataFrame(rows, "id long, doc_id long, bucket long, meets long, component long")
    pairs = near_dedup._pairs_with_leaders(members, 0).collect()
    assert sorted((r.a, r.b) for r in pairs) == [(i, 17) for i in range(40) if i != 17]


def test_documents_of_one_id_are_linked_through_each_text(spark):
    # Documents 0 to 4 have three texts each; every text has an edited copy.
    rows = [(i, prose(10 * i + k, 60)) for i in range(5) for k in range(3)]
    rows += [(10 * i + k + 100, prose(10 * i + k, 60) + " new end") for i in range(5) for k in range(3)]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert all(r.component_id == (r.doc_id if r.doc_id < 5 else (r.doc_id - 100) // 10) for r in got)


def test_small_sets_that_are_linked_share_a_band():
    rng = np.random.default_rng(4)
    for _ in range(2000):
        shingles = rng.integers(0, 2**64, 5, np.uint64)
        more, fewer = (near_dedup.band_keys(near_dedup.registers(np.sort(s))) for s in (shingles, shingles[1:]))
        assert (more == fewer).any()


def test_rare_shingles_propose_every_link(spark):
    rnd, texts = random.Random(8), []
    for g in range(6):
        base = prose(g, rnd.choice([6, 40, 90, 200])).split()
        for _ in range(30):
            copy = base[rnd.randint(0, len(base) // 8):len(base) - rnd.randint(0, len(base) // 8)]
            for _ in range(rnd.randint(0, len(copy) // 30 + 1)):
                copy[rnd.randrange(len(copy))] = rnd.choice(WORDS)
            texts.append(" ".join(copy))
    sets = [set(near_dedup.shingle_set(t, 4).tolist()) for t in texts]
    links = {(a, b) for a in range(len(sets)) for b in range(a + 1, len(sets)) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    apart = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "id long, text string, component long")
    pairs = near_dedup._pairs_with_rare_shingles(apart, 80, 4).collect()
    found = {(r.a, r.b) for r in pairs}
    assert len(links) > 300 and links <= found and len(found) == len(pairs)


def test_repeated_passages_match_a_table_of_all_strings(spark):
    a, b = prose(1, 120), prose(2, 90)
    texts = [a, f"start {a} end", prose(3, 100) + b[:260] + prose(4, 20), f"{b} {b}", "ab" * 300, b[:199], *ODD, a]
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + 200] for t in raw for i in range(len(t) - 199))
    got = {r.doc_id: r for r in repeated_passages.drop_repeated_passages(docs_of(spark, texts, 0), batch_bytes=500).collect()}
    for i, t in enumerate(raw):
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 199):
            if seen[t[k:k + 200]] > 1:
                gone[k:k + 200] = True
        kept = bytes(x for x, g in zip(t, gone) if not g)
        spans = np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(t), gone.sum(), spans, kept), i
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_edited_counts_equal_counting_again():
    # A tiny vocabulary: all bytes and a few merges.
    pieces = [bytes([i]) for i in range(256)] + [b"th", b"the", b" a", b"ll", b"  "]
    counts = token_counts.PieceCounts(b"\n".join(base64.b64encode(p) + b" %d" % i for i, p in enumerate(pieces)))
    split, rnd = regex.compile(token_counts.PATTERN), random.Random(3)
    make = lambda n: "".join(rnd.choice(["a", "the ", "  ", "\n", "'", "'ll", "7", "é", "!!", "\t "]) for _ in range(n))
    for _ in range(400):
        text = make(rnd.choice([0, 3, 60, 900]))
        tree = token_counts.CountTree.of(text, counts, split)
        edits = [(rnd.randint(0, len(text) + 2), rnd.choice([0, 2, 50]), make(rnd.choice([0, 2, 90]))) for _ in range(3)]
        text, _ = token_counts.edit_text(text, tree, edits, counts, split)
        assert tree.tokens == len(counts.encoding.encode_ordinary(text))


def test_page_text_keeps_the_article_only(spark):
    page = ("<html><head><title>t</title></head><body><nav>menu</nav><header>top</header><div class='site-ad'>buy</div>"
            "<article><header><h1>Head &amp; line</h1></header><p>One <b>two<br>three<p>four &copy; <script>x='</p>'</script></p>"
            "<div class=comments>nice</div></article><aside>side</aside><footer>end</footer></body></html>")
    plain = "<body><div class=bar>Home page {0}</div><div class=story><p>Story number {1} of its own</div></body>"
    rows = [(1, "http://a.x/1", page), (2, None, None), (3, "http://a.x/2", ""), (4, "x", "5 < 6 & 7 <b")]
    rows += [(10 + i, "http://b.x/", plain.format(i, prose(i, 3))) for i in range(8)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "Head & line\n\nOne two three\n\nfour ©"
    assert (got[2], got[3], got[4]) == ("", "", "5 < 6 & 7")
    assert all(got[10 + i] == f"Story number {prose(i, 3)} of its own" for i in range(8))
    assert page_blocks(None) == []


@pytest.mark.parametrize("html, text", [
    ("<div class='has-sidebar'><article><p>Kept</article></div><div class='sidebar'><article>Teaser</article></div>", "Kept"),
    ("<article><a title='it's'>One</a> link <b title=\"a > b\">isn't</b> lost</article><footer>It's over</footer>", "One link isn't lost"),
    ("<article><div class='related-work'>Earlier work</div><div class='related-posts'>More</div></article>", "Earlier work"),
    ("<article>Let <math><mi>x</mi> = 1</math>.</article>", "Let x = 1."),
    ("<form id=page><div class='banner modal'><main>Text<form>Name</form></main></div></form>", "Text"),
    ("<main>Text<section class=comments><article>First!</article></section></main>", "Text"),
    ("<p class=x title=\"open>A<p>B", "A\n\nB"),
])
def test_page_text_of_ordinary_and_broken_markup(html, text):
    blocks = page_blocks(html)
    best = max(part for _, part, _ in blocks)
    assert "\n\n".join(t for _, part, t in blocks if part == best) == text


@pytest.mark.parametrize("size", [1.0, 1e25])
def test_vector_search_finds_nearly_all_neighbours(spark, size):
    rng = np.random.default_rng(1)
    x = (rng.normal(size=(900, 16)) * size).astype(np.float32)
    x[100:160] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] + [1.0] * 15), (None, [1.0] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in vector_search.nearest_vectors(df, df.where("vec_id % 20 = 0"), k=20, shard_rows=300, block=16).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    scores, hits = x.astype(float) @ x.T.astype(float), 0
    for q in range(0, 900, 20):
        want = sorted((-scores[q, i], i) for i in range(900) if i != q)[:20]
        assert len(got[q]) == 20 and got[q] == sorted(got[q], key=lambda t: (-t[1], t[0]))
        hits += len({i for _, i in want} & {i for i, _ in got[q]})
    assert len(got) == 45 and hits >= 0.9 * 45 * 20
    assert re.fullmatch(r"\[.*\]", str(vector_search.nearest_vectors(df.limit(0), df.limit(0)).collect()))
