"""Operators that compare texts, vectors, addresses and files, each against a plain comparison of all rows."""

import datetime
import random

import numpy as np

from feedloom.llm.benchmarks import closest_end, find_leaks
from feedloom.llm.licenses import file_licenses
from feedloom.llm.passages import shared_passages
from feedloom.llm.url_lists import judge_captures
from feedloom.llm.vectors import parallel_groups

DOCS = "doc_id long, text string, id long, a string, node string, component string"


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, 7, "a", "b", "c") for i, t in rows], DOCS)


def smallest_reachable(ids, links):
    of = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            of[a] = of[b] = min(of[a], of[b])
    return of


def some_words(made, n):
    return [f"w{made.randrange(5000)}" for _ in range(n)]


def test_closest_end_equals_full_table():
    made = random.Random(2)
    for _ in range(1000):
        pattern, text = ([made.randrange(4) for _ in range(made.randrange(1, n))] for n in (10, 15))
        row = [0] * (len(text) + 1)
        for i, x in enumerate(pattern, 1):
            above, row = row, [i]
            for j, y in enumerate(text, 1):
                row.append(min(above[j - 1] + (x != y), above[j] + 1, row[-1] + 1))
        assert closest_end(pattern, text)[0] == min(row)


def test_benchmark_items_with_edits(spark):
    made = random.Random(4)
    items = [some_words(made, n) for n in (4, 30, 40)]
    edited = list(items[1])
    edited[5], edited[20] = "x", "y"
    broken = ["z" if k % 3 == 0 else w for k, w in enumerate(items[2])]
    texts = [[*some_words(made, 50), *items[0], "end"], [*edited, *some_words(made, 9)], broken, some_words(made, 20_000) + items[2], []]
    docs = docs_of(spark, [*((i, " ".join(t)) for i, t in enumerate(texts)), (8, None), (1, " ".join(texts[1]))])
    benchmark = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (7, None), (8, ""), (2, " ".join(items[2]))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_leaks(docs, benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1), (3, 2)}
    assert (found[0, 0].first_word, found[0, 0].edits, found[1, 1].edits, found[3, 2].first_word) == (50, 0, 2, 20_000)
    assert find_leaks(docs, benchmark.limit(0)).count() == find_leaks(docs.limit(0), benchmark).count() == 0


def test_any_word_of_a_short_item_may_be_changed(spark):
    item = "one two three four five six seven".split()
    texts = [" ".join(["before", *item[:i], "other", *item[i + 1 :], "after"]) for i in range(7)]
    benchmark = spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")
    assert {(r.doc_id, r.edits) for r in find_leaks(docs_of(spark, enumerate(texts)), benchmark).collect()} == {(i, 1) for i in range(7)}


def test_shared_passages(spark):
    made = random.Random(6)
    passage, short = some_words(made, 70), some_words(made, 40)
    own = [some_words(made, 90) for _ in range(4)]
    texts = [own[0] + passage, passage + own[1], own[2] + short, short + own[3], []]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in shared_passages(docs_of(spark, [*rows, rows[2], (9, None), (None, rows[0][1])])).collect()}
    assert set(found) == {0, 1}
    assert [tuple(p) for p in found[0].passages] == [(90, 160)] and [tuple(p) for p in found[1].passages] == [(0, 70)]
    assert shared_passages(docs_of(spark, rows).limit(0)).count() == 0


def test_parallel_vectors_equal_all_pairs(spark):
    made = np.random.default_rng(7)
    centres = made.normal(size=(12, 16))
    vectors = [(centres[i % 12] + made.normal(size=16) * 0.25).tolist() for i in range(300)]
    vectors += [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, vectors[0]]
    rows = [(i, v, None if i % 50 == 49 else i % 12 % 5) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([(*r, 1, 2) for r in [*rows, (None, vectors[0], 0)]], "vec_id long, embedding array<double>, label long, node long, links long")
    usable = [i for i, v, label in rows if v and label is not None and v[0] is not None and np.isfinite(v).all() and any(v)]
    unit = {i: np.array(vectors[i]) / np.linalg.norm(vectors[i]) for i in usable}
    links = [(i, j) for i in usable for j in usable if i < j and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.93]
    want = smallest_reachable(range(len(rows)), links)
    found = parallel_groups(table).collect()
    assert links and len(found) == len(rows) + 1
    for row in found:
        if row.vec_id is not None:
            n = sum(row.vec_id in link for link in links)
            assert (row.n_links, row.component_id, row.kept) == (n, want[row.vec_id], want[row.vec_id] == row.vec_id)
    assert parallel_groups(table.limit(0)).count() == 0


def test_captures_follow_the_lists_of_their_day(spark):
    day = datetime.date.fromisoformat
    entries = [("ads", "shop.example", "2025-01-10", "add"), ("ads", "shop.example", "2025-02-10", "remove"), ("ads", "shop.example", "2025-03-10", "add")]
    entries += [("ads", "shop.example", "2025-03-10", "add"), ("spam", None, "2025-01-01", "add"), ("spam", "shop.example", None, "add")]
    days = ["2025-01-09", "2025-01-10", "2025-02-09", "2025-02-10", "2025-03-11"]
    captures = [(i, "https://www.shop.example/a?b", day(d), "x") for i, d in enumerate(days)]
    captures += [(5, None, day(days[1]), "x"), (6, "no address", day(days[1]), "x"), (7, "http://shop.example", None, "x"), captures[1]]
    listed = spark.createDataFrame([(a, b, c and day(c), d) for a, b, c, d in entries], "list string, scope string, day date, action string")
    pages = spark.createDataFrame(captures, "page_id long, url string, fetched date, scope string")
    found = {r.page_id: r.listed for r in judge_captures(pages, listed).collect()}
    assert found == {0: False, 1: True, 2: True, 3: False, 4: True, 5: False, 6: False, 7: False}
    assert not any(r.listed for r in judge_captures(pages, listed.limit(0)).collect())
    assert judge_captures(pages.limit(0), listed).count() == 0


def test_licences_come_from_the_nearest_folder(spark):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    files = [("LICENSE", mit), ("a/x.py", "print"), ("a/b/COPYING", gpl), ("a/b/c/y.py", None), ("a/b/z.py", f"# {mit}\ncode"), (None, mit), ("a/x.py", "print")]
    table = spark.createDataFrame([(*f, "n") for f in files], "path string, text string, license string")
    templates = spark.createDataFrame([("MIT", mit), ("GPL-3.0", gpl)], "license string, text string")
    found = {r.path: (r.license, r.found_in) for r in file_licenses(table, templates).collect()}
    assert found == {
        "LICENSE": ("MIT", "LICENSE"), "a/x.py": ("MIT", "LICENSE"), "a/b/COPYING": ("GPL-3.0", "a/b/COPYING"),
        "a/b/c/y.py": ("GPL-3.0", "a/b/COPYING"), "a/b/z.py": ("MIT", "a/b/z.py"),
    }
    assert file_licenses(table.limit(0), templates).count() == 0


def test_licences_spread_over_lines_or_inside_long_ones(spark):
    gpl = "This work is licensed under the GNU General Public License, version 3."
    long = " ".join(f"w{i}" for i in range(60))
    files = [("a.c", "# This work is licensed\n# under the GNU General\n# Public License, version 3.\ncode"), ("b.c", f"{long} {gpl} {long}"), ("c.c", long)]
    files += [("LICENSE", gpl), ("own/LICENSE", "ask the author first"), ("own/x/d.c", "code"), ("other/e.c", "code")]
    table = spark.createDataFrame(files, "path string, text string")
    templates = spark.createDataFrame([("GPL-3.0", gpl)], "license string, text string")
    found = {r.path: (r.license, r.found_in) for r in file_licenses(table, templates).collect()}
    assert found == {
        "a.c": ("GPL-3.0", "a.c"), "b.c": ("GPL-3.0", "b.c"), "c.c": ("GPL-3.0", "LICENSE"), "LICENSE": ("GPL-3.0", "LICENSE"),
        "own/LICENSE": (None, None), "own/x/d.c": (None, None), "other/e.c": ("GPL-3.0", "LICENSE"),
    }
