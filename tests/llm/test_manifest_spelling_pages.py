"""Dataset manifests, spelling variants and page texts against brute force, odd rows included."""

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from chunkwise.llm import html_text, merkle, spelling

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def grow(nodes):
    """The root of a tree and each leaf's path as (place among its siblings, siblings)."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    paths[leaf].append((i - run[0], [nodes[j] for j in run if j != i]))
        members = [sum((members[i] for i in run), []) for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def test_manifest_equals_trees_built_by_hand(spark):
    rows = [(i, "web", "en", i % 7, f"text {i}") for i in range(1500)]
    rows += [(5, None, None, None, None), (None, "a", None, 1, "ä"), (5, None, None, None, None), (9, "b", "de", 2, "")]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("tree", F.lit("clash")).repartition(3)
    found = merkle.check_rows(merkle.build_manifest(table, carry=("doc_id", "text", "tree")), F.col("leaf")).drop("path")
    trees = [sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0], leaf_of(r)))
             for lang in (None, "de", "en")]
    grown = [grow([leaf_of(r) for r in tree]) for tree in trees]
    root, upper = grow([subroot for subroot, _ in grown])
    expected = []
    for tree, (subroot, paths), above in zip(trees, grown, upper):
        for row, path in zip(tree, paths):
            proof = digest(*(s for _, siblings in path + above for s in siblings))
            expected.append((row[0], row[4], "clash", leaf_of(row), subroot, root, proof, root, True))
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)) for r in found.collect())


def test_changed_rows_are_noticed(spark):
    table = spark.createDataFrame([(i, None, "en", 1, "") for i in range(5)], SCHEMA)
    changed = merkle.row_digest([F.col("doc_id"), F.lit(None), F.lit("en"), F.lit(2), F.lit("")])
    manifest = merkle.build_manifest(table.withColumn("copy", changed), carry=("doc_id", "copy"))
    checked = merkle.check_rows(manifest, F.when(F.col("doc_id") == 3, F.col("copy")).otherwise(F.col("leaf")))
    assert {r.doc_id: r.verified for r in checked.collect()} == {i: i != 3 for i in range(5)}


def test_manifest_of_no_rows_and_of_one(spark):
    table = spark.createDataFrame([(1, "a", "en", 1, "x")], SCHEMA)
    only = merkle.check_rows(merkle.build_manifest(table), F.col("leaf")).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.proof_sha256 == digest()
    assert merkle.build_manifest(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        merkle.build_manifest(table.withColumn("leaf", F.lit(1)), carry=("leaf",))


def is_one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    cut = {b[:i] + b[i + 1 :] for i in range(len(b))}
    return a in cut if len(a) < len(b) else sum(x != y for x, y in zip(a, b)) == 1


def test_near_words_equal_all_pairs(spark):
    draw = random.Random(3)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 9))) for _ in range(600)} | {"a" * i for i in range(1, 12)}
    table = spark.createDataFrame([(w, i) for i, w in enumerate(sorted(words))], "word string, n long")
    found = [(r.word, r.near) for r in spelling.near_words(table, len(words)).collect()]
    assert sorted(found) == sorted((a, b) for a, b in itertools.permutations(words, 2) if is_one_edit(a, b))


def test_forms_and_roots(spark):
    counts = {"flavours": 2000, "flavour": 150, "flavor": 12, "flavr": 1, "flavxur": 15, "flavoxr": 2, "zebrafish": 3}
    rows = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(
        spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert rows == {
        "flavours": (None, "flavours", 2000, 1, None), "flavour": ("flavours", "flavours", 150, 4, 2000),
        "flavor": ("flavour", "flavours", 12, 3, 150), "flavr": ("flavor", "flavours", 1, 1, 12),
        "flavxur": ("flavour", "flavours", 15, 1, 150), "flavoxr": ("flavour", "flavours", 2, 2, 150),
        "zebrafish": (None, "zebrafish", 3, 0, None)}


def test_words_of_odd_texts(spark):
    texts = [None, "", "Größere größere GRößERE", "longestword " * 3, "x" * 5_000_000, "ÉCOLIERS écoliers ÉCOLIERS", "once-upon"]
    table = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    assert dict(map(tuple, spelling.word_counts(table).collect())) == {"größere": 3, "longestword": 3, "École"[0] + "coliers": 2}
    assert spelling.spelling_variants(spelling.word_counts(table.limit(0))).count() == 0


# A page made up for the test.
PAGE = """<!doctype html><html><head><title>no</title><body class="has-sidebar"><header class=site-header><a href=/>Logo</a></header>
<form><div class="cookie-notice">We use cookies. <button>OK</button></div><div class="post-content"><header><h1>Title</h1></header>
<p>One &amp; two<br>three&nbsp;four.<div class="ad-slot"><p>Buy now.</p></div><ul><li>a<li>b</ul>
<p>Five<script>if (a<b) "</p>"</script> <i>six</i><select><option>no</select> &ampseven<!-- no --></p>
<section id="comments"><article class="comment"><p>Nice post.</p></article></section></div></form><aside>Side</aside>
<div class=footer>Bye"""


def test_page_text(spark):
    pages = [(1, PAGE), (2, None), (3, ""), (3, ""), (4, "Plain & simple."), (5, "<p>a<"), (6, "<!-- open <p>a"), (7, "<div a='>b")]
    table = spark.createDataFrame(pages, "page_id long, html string")
    found = sorted((r.page_id, r.text) for r in html_text.extract_text(table).collect())
    assert found == [(1, "Title\nOne & two three four.\na\nb\nFive six &seven"), (2, ""), (3, ""), (3, ""),
                     (4, "Plain & simple."), (5, "a<"), (6, ""), (7, "")]
    assert html_text.extract_text(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        html_text.extract_text(table, text_col="HTML")


def test_what_is_learned_judges_unmarked_blocks(spark):
    prose = "This is a sentence of some length, as articles have them, and it ends with a full stop."
    marked = f"<nav><a href=a>News</a></nav><nav><a href=b>Sport</a></nav><article><p>{prose}</p><p>{prose}</p></article>"
    table = spark.createDataFrame([(marked,)] * 20, "html string")
    bare = f"<div><div><a href=a>News</a></div><div><a href=b>Sport</a></div></div><div><p>{prose}</p><p>{prose}</p></div>"
    assert html_text.main_text(bare, html_text.learn_text_costs(table)) == f"{prose}\n{prose}"


def test_least_cut_equals_all_cuts():
    draw = random.Random(4)
    for _ in range(200):
        n = draw.randint(1, 7)
        scores = [draw.randint(-5, 5) for _ in range(n)]
        ties = [(*draw.sample(range(n), 2), draw.randint(1, 4)) for _ in range(2 * n if n > 1 else 0)]

        def cost(keep):
            lost = sum(abs(s) for s, k in zip(scores, keep) if (s > 0) != k and s)
            return lost + sum(c for a, b, c in ties if keep[a] != keep[b])

        best = min(itertools.product((True, False), repeat=n), key=lambda keep: (cost(keep), -sum(keep)))
        assert html_text.least_cut(scores, ties) == list(best)
