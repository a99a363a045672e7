"""Corpus operators against brute-force versions, on small invented texts."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fxledger.llm import context_tree, quality_rules
from fxledger.llm.decontamination import find_passages
from fxledger.llm.language_id import identify, learn_languages
from fxledger.llm.line_dedup import remove_repeated_lines
from fxledger.llm.mixing import mix, targets
from fxledger.llm.near_dedup import near_copies
from fxledger.llm.quality_classifier import learn_quality, score_quality
from fxledger.llm.substring_dedup import remove_repeated_runs
from fxledger.llm.url_filter import GlobSet, HostRule, judge_urls

# Columns named like ones the operators make themselves.
SCHEMA = "doc_id long, text string, source string, id long, hash long, chunk int, n_shingles int"


def frame(spark, texts):
    """Documents numbered from 0; a pair gives the id too."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "ab"[(i or 0) % 2], 1, 2, 3, 4) for i, t in rows], SCHEMA)


def some_texts(seed=3, n=60):
    """Texts of few words, some of which hold parts of earlier ones."""
    draw = random.Random(seed)
    texts = []
    for _ in range(n):
        words = [draw.choice("abcdefgh") * draw.randint(1, 3) for _ in range(draw.randint(0, 90))]
        if texts and draw.random() < 0.6:
            old = draw.choice(texts).split()
            start = draw.randint(0, len(old))
            at = draw.randint(0, len(words))
            words[at:at] = old[start : start + draw.randint(5, 60)]
        texts.append("".join(w + draw.choice([" ", " ", " ", "\n", "\t "]) for w in words))
    return texts


ODD = [None, "", " \n\n ", "x", "ÄÖ é\u00a0z", "a b\r\nc\0d", "long " * 30_000, "same text here", "same text here"]


def test_repeated_runs(spark):
    texts = some_texts() + ODD
    seen = set()
    expected = {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = set()
        for p in range(len(words) - 14):
            key = tuple(words[p : p + 15])
            gone |= set(range(p, p + 15)) if key in seen else set()
            seen.add(key)
        kept = b" ".join(w for p, w in enumerate(words) if p not in gone).decode()
        expected[i] = (len(words), len(gone), kept)
    rows = remove_repeated_runs(frame(spark, texts), window=15, chunk_bytes=2000).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == expected
    assert sum(e[1] for e in expected.values()) > 100


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_repeated_lines(spark, min_lines):
    draw = random.Random(min_lines)
    texts = ["\n".join(draw.choice(["a", "b", "c d", "", " "]) for _ in range(draw.randint(1, 9))) for _ in range(40)]
    texts = [None, "", *texts]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        worded = [j for j, line in enumerate(lines) if line.strip()]
        gone = set()
        for p in range(len(worded) - min_lines + 1):
            run = worded[p : p + min_lines]
            key = tuple(lines[j] for j in run)
            gone |= set(run) if key in seen else set()
            seen.add(key)
        expected[i] = (None if text is None else "\n".join(x for j, x in enumerate(lines) if j not in gone), len(gone))
    docs = frame(spark, texts)
    result = remove_repeated_lines(docs, min_lines)
    assert result.columns == [*docs.columns, "removed_lines"]
    assert {r.doc_id: (r.text, r.removed_lines) for r in result.collect()} == expected


def test_long_passages_between_other_lines(spark):
    long = " ".join(f"word{i}" for i in range(60))
    half, rest = long[: long.index(" word30")], long[long.index("word30") :]
    texts = [f"a\n{long}\nb", f"c\n{long}\nd", long, f"e\n{half}\n\n{rest}\nf", f"a\n{half}\n{rest}\nc", f"g\n{half}\nb"]
    docs = frame(spark, texts)
    left = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert left == {**dict(enumerate(texts)), 1: "c\nd", 2: "", 4: "a\nc"}
    # Two lines are a run by their words also where four lines are asked for.
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs, min_lines=4).collect()} == left


def test_near_copies(spark):
    draw = random.Random(5)
    texts = ["", None, "One two", "one  TWO", "one two three"]
    for _ in range(12):
        words = [str(draw.randint(0, 999)) for _ in range(draw.randint(30, 200))]
        for _ in range(draw.randint(1, 5)):
            words = list(words)
            words[draw.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[p : p + 5]) for p in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(group, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = {r.doc_id: r for r in near_copies(frame(spark, texts), 85).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert len(set(group)) < len(texts) - 5


def weighted(data, context, depth):
    """Probability that context-tree weighting gives the bits after a context, from its definition."""
    here = [bit for before, bit in data if before.endswith(context)]
    a, b = here.count(0), here.count(1)
    own = math.exp(math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1)) / math.pi
    if len(context) == depth or not here:
        return own
    below = 1.0
    if len(context) < depth:
        for letter in {before[len(before) - len(context) - 1] for before, _ in data if before.endswith(context)}:
            below *= weighted(data, bytes([letter]) + context, depth)
    return own / 2 + below / 2


def test_context_tree_follows_its_definition():
    text = b"abracadabra abrab cab"
    keys, _ = context_tree._sequences([text])
    model = context_tree._learn(*np.unique(keys, return_counts=True), 0)
    asked = context_tree._sequences([b"abcabx"])[0]
    found = context_tree._predict(asked, model, {})
    padded = bytes(5) + text + b"\0"
    letters = bytes(5) + b"abcabx\0"
    for i, log_p in enumerate(found):
        before, letter, expected = letters[i : i + 5], letters[i + 5], 0.0
        for bit in range(8):
            data = [
                (padded[p - 5 : p], padded[p] >> (7 - bit) & 1)
                for p in range(5, len(padded))
                if padded[p] >> (8 - bit) == letter >> (8 - bit)
            ]
            new = (before, letter >> (7 - bit) & 1)
            expected += math.log(weighted([*data, new], b"", 5) / weighted(data, b"", 5))
        assert log_p == pytest.approx(expected, rel=1e-6)


def test_text_probability(spark):
    texts = some_texts() + ODD
    docs = frame(spark, texts)
    train = [(text or "").lower().split() + [None] for i, text in enumerate(texts) if i % 4]
    model = context_tree.fit(docs.where("doc_id % 4 <> 0"), chunk_bytes=3000)
    counts = Counter(itertools.chain(*train))
    total = sum(counts.values())
    assert (model.train_tokens, model.distinct_tokens) == (total, len(counts))
    rows = {r.doc_id: r for r in context_tree.score(docs, model, chunk_bytes=2000).collect()}
    for i, text in enumerate(texts):
        tokens = [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens)
        # Python's lower() above is wider than A-Z; the texts have other capitals in one word.
        assert rows[i].n_tokens == len(tokens)
        if text != ODD[4]:
            assert rows[i].base_score == pytest.approx(base)
        assert rows[i].score < 0


def test_targets_are_shared_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 50), ("c", 20)], "source string, size long")
    found = {r.source: r.target for r in targets(sizes, (5, 2, 1), 150, 2).collect()}
    assert found == {"a": 20, None: 100, "c": 40, "b": 110}


def test_targets_of_a_million_sources(spark):
    sizes = spark.range(1_000_001).selectExpr("concat('host', id) AS source", "id % 100 AS size")
    found = targets(sizes, (5, 2, 1), 150, 2)
    row = found.selectExpr("count(*) AS n", "sum(size) AS words", "sum(target) AS target", "max(target - 2 * size) AS over").first()
    assert row.n == 1_000_001 and row.over <= 0
    assert row.target == pytest.approx(1.5 * row.words)


def test_mix_meets_targets(spark):
    docs = frame(spark, some_texts(n=400) + ODD)
    rows = mix(docs, weights=(3, 1), percent=90, most_copies=2).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix(docs, weights=(3, 1), percent=90).collect()))
    for odd in (0, 1):
        own = [r for r in rows if r.doc_id % 2 == odd]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
    assert all(0 <= r.taken <= 2 * r.size and r.taken == r.copies * r.size for r in rows)


def test_globs_match_like_regular_expressions():
    draw = random.Random(2)
    globs = ["*a*b*", "ab?", "*", "?*c", "a*a", "", "abc" * 30 + "*c"] * 3
    texts = ["".join(draw.choice("abc") for _ in range(draw.randint(0, 9))) for _ in range(300)]
    texts += ["abc" * 30 + "c", "abc" * 30]
    found = GlobSet([g.encode() for g in globs]).matches([t.encode() for t in texts])
    for text, row in zip(texts, found):
        for glob, fits in zip(globs, row):
            pattern = glob.replace("*", ".*").replace("?", ".")
            assert fits == bool(re.fullmatch(pattern, text))


def test_url_rules(spark):
    rules = [HostRule("com", "/", True), HostRule("a.com", "/en/", False), HostRule("net", "/fr/", False)]
    cases = {
        "http://A.com/en/x?q": ("a.com", "/en/x", "a.com/en/", "block"),
        "https://www.a.com/de/#": ("www.a.com", "/de/", "com/", "allow"),
        "http://notcom/": ("notcom", "/", None, "allow"),
        "http://b.net/fr": ("b.net", "/fr", None, "allow"),
        "http://b.net/x/net/fr/": ("b.net", "/x/net/fr/", None, "allow"),
        "http://b.org/casino": ("b.org", "/casino", None, "allow"),
        "http://casino.org?com/": ("casino.org", "", None, "block"),
        "no scheme.com/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "x://" + "y" * 50_000 + ".com/": ("y" * 50_000 + ".com", "/", "com/", "allow"),
    }
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(cases)], "page_id long, url string, host string")
    rows = judge_urls(pages, rules).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in rows] == list(cases.values())


def test_passages_with_few_edits_are_found(spark):
    draw = random.Random(4)
    passage = " ".join("".join(draw.choice("abcdeimnort") for _ in range(6)) for _ in range(30))
    other = " ".join("".join(draw.choice("abcdeimnort") for _ in range(6)) for _ in range(90))
    edited = passage[:50] + passage[53:120] + "xy" + passage[120:]
    texts = [other, f"{other} {passage.upper()}! {other}", f"{other}\n{edited}", passage[:90], None, "", passage]
    benchmark = spark.createDataFrame([(7, passage), (8, None), (9, "short")], "item_id long, text string")
    rows = find_passages(frame(spark, texts), benchmark).collect()
    assert sorted(map(tuple, rows)) == [(1, 7, 0), (2, 7, 5), (6, 7, 0)]


def test_languages(spark):
    rows = [("the cat and the dog", "en"), ("le chat et la souris", "fr"), (None, "fr"), ("no label", None)]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert list(model) == ["en", "fr"]
    found = identify(frame(spark, ["The dog!", "la souris", None, "12 ?!", ""]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["en", "fr", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found)


def test_quality_is_learned(spark):
    good, bad = "a plain sentence about nothing", "a&&& plain$$$ sentence&&& about### nothing%%%"
    labelled = [(f"{good} {i}", 1) for i in range(80)] + [(f"{bad} {i}", 0) for i in range(80)] + [(None, None)]
    weights = learn_quality(spark.createDataFrame(labelled, "text string, label int"))
    scores = [r.score for r in score_quality(frame(spark, [good, bad, None, ""]), weights).orderBy("doc_id").collect()]
    assert scores[0] > 0.7 and scores[1] < 0.3 and scores[2] == scores[3]


def test_rules_are_learned_and_applied(spark):
    good = "some quite plain words about very little in one line and then a few more of them to make it long enough {}"
    texts = [good.format(i) for i in range(60)] + [good.format(i).replace(" ", "### ") for i in range(60)]
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, quality int")
    docs = frame(spark, texts + ODD)
    rules = quality_rules.learn_from(docs, labels)
    assert rules
    rows = quality_rules.judged(quality_rules.text_statistics(docs), rules).collect()
    assert {r.doc_id for r in rows if r.kept} == set(range(60))
    assert {r.doc_id for r in rows if r.base_failed} == set(range(120, 129))


def test_empty_tables(spark):
    docs = frame(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert remove_repeated_runs(docs).count() == 0
    assert remove_repeated_lines(docs).count() == 0
    assert near_copies(docs).count() == 0
    assert mix(docs).count() == 0
    assert find_passages(docs, benchmark).count() == 0
    assert find_passages(frame(spark, ODD), benchmark).count() == 0
    assert quality_rules.learn_from(docs, labels) == []
    assert identify(frame(spark, ["a"]), learn_languages(docs.withColumnRenamed("source", "lang"))).first().lang_pred == "und"
    weights = learn_quality(spark.createDataFrame([], "text string, label int"))
    assert score_quality(frame(spark, ["a"]), weights).first().score == 0.5
    model = context_tree.fit(docs)
    assert context_tree.score(docs, model).count() == 0
    assert context_tree.score(frame(spark, ["a"]), model).first().base_score is None


def test_null_and_repeated_ids(spark):
    text = " ".join(map(str, range(30)))
    docs = frame(spark, [(None, text), (None, None), (5, text), (5, text), (6, "other")])
    for result in (remove_repeated_runs(docs), remove_repeated_lines(docs), near_copies(docs), mix(docs)):
        assert result.count() == 5
    assert context_tree.score_held_out(docs, docs.doc_id.isNull()).count() == 5
