"""The manifest, vector codes and URL filter against plain versions of themselves, on small rows with odd cases."""
import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hexlore.llm import vector_codes
from hexlore.llm.merkle_manifest import addresses, build_tree, check_received, sibling_paths, tree_size
from hexlore.llm.url_filter import ORDER, Rule, calibrate, judge_urls, learn_ratios, with_score
from hexlore.llm.vector_codes import Coding, assign, compress, reassign

DOCUMENTS = "doc_id long, source string, lang string, n_chars int, text string, received_text string, tree int, position int"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([_hash(*last[a:a + 8]) for a in range(0, len(last), 8)])
    return levels


def _siblings(levels, at):
    found = []
    for nodes in levels[:-1]:
        start = at // 8 * 8
        found.append((nodes[start:at], nodes[at + 1:start + 8]))
        at //= 8
    return found


def _leaf(*values):
    return _hash(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in values))


@pytest.mark.parametrize("levels", [1, 2, 3, 4, 5])
def test_every_node_has_its_own_address(levels):
    found = np.concatenate([addresses(depth, np.arange(8 ** depth), levels) for depth in range(levels)])
    assert sorted(found.tolist()) == list(range(tree_size(levels)))
    assert found[0] == 0


def test_subtrees_lie_in_one_piece():
    # Four levels are cut into a tree of two and 64 subtrees of two, nine nodes each.
    below = np.concatenate([addresses(2, np.array([5]), 4), addresses(3, np.arange(40, 48), 4)])
    assert below.tolist() == list(range(9 + 5 * 9, 9 + 6 * 9))


@pytest.mark.parametrize("highest", [1, 4])  # the first gives several layers of blocks
def test_manifest_equals_a_plain_tree(spark, highest):
    # Made up for this test: texts with and without capitals, NULLs and repeated ids.
    rows = [(i, "web" if i % 3 else None, lang, i if i % 5 else None, text, text.lower() if text and i % 4 == 0 else text, 1, 2)
            for lang, size in ((None, 9), ("", 1), ("de", 65), ("en", 600), ("é", 8))
            for i in range(size) for text in [None if i % 11 == 3 else "" if i % 11 == 4 else f"Text {i} ü"]]
    rows += [(7, "a", "en", 1, "Same id", "Same id", 1, 2), (7, "b", "en", 1, "Same id", "Same ID", 1, 2), (None, None, "en", None, None, None, 1, 2)]
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((-1 if row[0] is None else row[0], _leaf(row[0], row[1], row[2], row[3], row[4]), row))
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in langs:
        groups[lang].sort(key=lambda leaf: leaf[:2])
        trees[lang] = _levels([leaf for _, leaf, _ in groups[lang]])
    top = _levels([trees[lang][-1][0] for lang in langs])
    expected = []
    for place, lang in enumerate(langs):
        for at, (_, leaf, row) in enumerate(groups[lang]):
            path = _siblings(trees[lang], at) + _siblings(top, place)
            node = _leaf(row[0], row[1], row[2], row[3], row[5])
            for before, after in path:
                node = _hash(*before, node, *after)
            proof = _hash(*(digest for before, after in path for digest in before + after))
            expected.append((row[0], leaf, trees[lang][-1][0], top[-1][0], proof, node, node == top[-1][0]))
    found = [tuple(row) for row in check_received(spark.createDataFrame(rows, DOCUMENTS), highest).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_full_blocks_equal_a_plain_tree():
    leaves = [hashlib.sha256(str(i).encode()).digest() for i in range(700)]
    levels, nodes = _levels([leaf.hex() for leaf in leaves]), build_tree(b"".join(leaves), 4)
    assert nodes[:32].hex() == levels[-1][0]
    for at, path in enumerate(sibling_paths(nodes, 700, 4)):
        assert path == [("".join(before), "".join(after)) for before, after in _siblings(levels, at)]


def test_a_manifest_of_nothing_or_one_row(spark):
    assert check_received(spark.createDataFrame([], DOCUMENTS)).count() == 0
    row = check_received(spark.createDataFrame([(1, None, None, None, "A", "a", 0, 0)], DOCUMENTS)).first()
    assert row.root == row.subroot == row.leaf == _leaf(1, None, None, None, "A") and row.proof_sha256 == _hash("")
    assert row.folded_root == _leaf(1, None, None, None, "a") and not row.verified


def _plain_codes(rows, coding):
    """Lloyd's rounds that compare every part with every entry."""
    width = len(rows[0]) // coding.parts
    books = [[row[p * width:(p + 1) * width] for row in rows[:coding.entries]] for p in range(coding.parts)]

    def nearest(row, p):
        part = row[p * width:(p + 1) * width]
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), at) for at, entry in enumerate(books[p]))
    for _ in range(coding.rounds):
        for p in range(coding.parts):
            members = defaultdict(list)
            for row in rows:
                members[nearest(row, p)[1]].append(row[p * width:(p + 1) * width])
            for at, parts in members.items():
                books[p][at] = [sum(column) // len(parts) for column in zip(*parts)]
    found = [[nearest(row, p) for p in range(coding.parts)] for row in rows]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return [("".join(f"{at:02x}" for _, at in row), sum(error for error, _ in row)) for row in found], digest


@pytest.mark.parametrize("coding", [Coding(4, 8, 2), Coding(2, 64, 5)])
def test_codes_equal_full_comparisons(spark, coding):
    chance = random.Random(3)
    # Few different values, so that ties are common.
    vectors = [[chance.choice([-1.5, -0.3, 0.0, 0.001, 0.2, 2.0]) for _ in range(8)] for _ in range(300)]
    rows = [(i, vector, None if i % 7 == 0 else i % 3, "x") for i, vector in enumerate(vectors)]
    dropped = [(-3, None, 1, "x"), (-2, [float("nan")] * 8, 1, "x"), (-1, [1.0] * 7 + [None], 1, "x"), (400, [float("inf")] * 8, 1, "x")]
    uncoded = [(401, [1.0], 1, "x"), (402, [], 1, "x"), (403, [1e30] * 8, 1, "x")]
    given = spark.createDataFrame(rows + dropped + uncoded, "vec_id long, embedding array<float>, label int, code string")
    found = {row.vec_id: row for row in compress(given, coding).collect()}
    plain, digest = _plain_codes([[math.floor(float(np.float32(x)) * 256) for x in vector] for vector in vectors], coding)
    assert [(found[i].code, found[i].error) for i in range(300)] == plain
    assert {row.codebooks_sha256 for row in found.values()} == {digest}
    for label in (None, 0, 1, 2):
        errors = [plain[i][1] for i in range(300) if rows[i][2] == label]
        assert {found[i].label_error for i in range(300) if rows[i][2] == label} == {sum(errors)}
    assert set(found) == set(range(300)) | {401, 402, 403} and all(found[i].code is None and found[i].error is None for i in (401, 402, 403))


def test_only_moved_entries_are_compared(monkeypatch):
    chance = np.random.default_rng(2)
    parts, entries = chance.integers(-4, 5, (500, 2)), chance.integers(-4, 5, (20, 2))
    codes, errors = assign(parts, entries)
    moved = np.zeros(20, bool)
    moved[[3, 11]] = True
    entries[moved] += 1
    compared = []
    measure = vector_codes.distances
    monkeypatch.setattr(vector_codes, "distances", lambda a, b: compared.append(len(a) * len(b)) or measure(a, b))
    again = reassign(parts, codes, errors, entries, moved)
    lost = int(moved[codes].sum())
    assert sum(compared) == lost * 20 + (500 - lost) * 2
    for found, full in zip(again, assign(parts, entries), strict=True):
        assert (found == full).all()


def test_no_vectors_give_no_codes(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert compress(empty).count() == 0
    assert compress(spark.createDataFrame([(1, None, 2)], empty.schema)).count() == 0


RULES = [Rule("com", "/", True), Rule("bad.com", "/x/", False), Rule("good.bad.com", "/x/", True), Rule("net", "/", False)]


def test_the_longest_rule_decides(spark):
    # Made up for this test: URLs without a scheme, host, path or text, and with capitals and line ends.
    urls = {None: ("", "", None), "": ("", "", None), "a.com/x": ("", "", None), "http://A.Com/X?q=/": ("a.com", "/X", "com/"), "http://a.com": ("a.com", "", None),
            "http://bad.com/x/1": ("bad.com", "/x/1", "bad.com/x/"), "http://w.bad.com/x/1#/y": ("w.bad.com", "/x/1", "bad.com/x/"),
            "http://notbad.com/x/": ("notbad.com", "/x/", "com/"), "http://a.good.bad.com/x/": ("a.good.bad.com", "/x/", "good.bad.com/x/"),
            "x\n://é.net/\n://b": ("é.net", "/\n://b", "net/"), "http://a.org/é": ("a.org", "/é", None), "://?": ("", "", None)}
    pages = spark.createDataFrame([(1, url, "com", 0.5) for url in urls], "page_id long, url string, host string, score double")
    found = judge_urls(pages, RULES).collect()
    assert sorted(((row.host, row.path, row.rule) for row in found), key=str) == sorted(urls.values(), key=str)
    allows = {rule.name: rule.allow for rule in RULES}
    assert all((row.verdict == "allow") == allows[row.rule] for row in found if row.rule)
    assert judge_urls(pages.limit(0), RULES).count() == 0


def _plain_score(counts, url):
    """Both models by their recursive definition."""
    text = "^" * ORDER + "".join("0" if c in "0123456789" else c if c in "^abcdefghijklmnopqrstuvwxyz./-" else "*" for c in url.lower())

    def chance(side, context, letter):
        shorter = chance(side, context[1:], letter) if context else 1 / 32
        following = counts[side][context]
        kinds = max(1, len(following))
        return (following.get(letter, 0) + kinds * shorter) / (sum(following.values()) + kinds)
    pairs = [(text[at - ORDER:at], text[at]) for at in range(ORDER, len(text))]
    return sum(math.log(chance(True, *pair) / chance(False, *pair)) for pair in pairs) / len(pairs)


def test_scores_equal_the_plain_models(spark):
    taught = [("http://a.org/12", True), ("http://ab.org/é", True), ("http://spam.org/1", False), ("spam", False), ("", False), (None, True)]
    counts = {side: defaultdict(lambda: defaultdict(int)) for side in (True, False)}
    for url, side in taught:
        text = "^" * ORDER + "".join("0" if c.isdigit() else c if c in "abcdefghijklmnopqrstuvwxyz./-" else "*" for c in url or "")
        for at in range(ORDER, len(text)):
            for size in range(ORDER + 1):
                counts[side][text[at - size:at]][text[at]] += 1
    ratios = learn_ratios(spark.createDataFrame(taught, "url string, allowed boolean"))
    asked = ["http://a.org/99", "spam spam", "q", "HTTP://Spam.ORG/?é"]
    found = with_score(spark.createDataFrame([(url, i) for i, url in enumerate([*asked, "", None])], "url string, id int"), ratios)
    scores = dict(found.select("id", "score").collect())
    assert [scores[i] for i in range(4)] == pytest.approx([_plain_score(counts, url) for url in asked], abs=1e-5)
    assert scores[4] is None and scores[5] is None


def test_unknown_urls_are_judged_by_their_spelling(spark):
    # Made up for this test: blocked hosts share a word that some unknown hosts have too.
    chance = random.Random(1)
    name = lambda: "".join(chance.choices("abcdefghijklmnop", k=6))
    pages = [(i, f"http://{name()}.com/{i}") for i in range(200)] + [(i, f"http://casino-{name()}.net/win{i}") for i in range(200, 400)]
    pages += [(i, f"http://{name()}.org/{i}") for i in range(400, 450)] + [(i, f"http://casino-{name()}.org/win{i}") for i in range(450, 500)]
    found = {row.page_id: row for row in judge_urls(spark.createDataFrame(pages, "page_id long, url string"), [RULES[0], RULES[3]]).collect()}
    assert all(found[i].verdict == "allow" and found[i].rule is None for i in range(400, 450))
    assert all(found[i].verdict == "block" for i in range(450, 500))


def test_the_threshold_balances_both_errors(spark):
    scored = spark.createDataFrame([(True, 0.5), (True, 0.1), (True, 0.9), (False, 0.2), (False, -1.0), (False, -2.0)], "allowed boolean, score double")
    assert calibrate(scored) == pytest.approx(-0.45)  # between -1 and 0.1
    assert calibrate(scored.where("allowed")) is None
