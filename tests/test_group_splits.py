"""Splits that keep linked samples together, against the counts of plain splits."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

from foldlab.operators import near_copies as N
from foldlab.operators.components import connected_components
from foldlab.operators.group_splits import split_groups
from foldlab.operators.splits import prepare_splits
from foldlab.plans import reviews
from foldlab.session import Steps

PARTS = {"test": lambda r: r.split == "test"}
PARTS |= {f"fold {f}": lambda r, f=f: r.fold == f for f in range(5)}
PARTS |= {f"val {f}": lambda r, f=f: r.fold == f and r.split == "val" for f in range(5)}


def counts(rows):
    return Counter((r.target, name) for r in rows for name, holds in PARTS.items() if holds(r))


def check(spark, rows):
    """No group is parted, and each part's rows are off by less than three of the largest groups."""
    groups = defaultdict(set)
    for r in rows:
        groups[r.group_id].add((r.split, r.fold))
    assert all(len(parts) == 1 for parts in groups.values())
    largest = max(Counter(r.group_id for r in rows).values())
    plain = spark.createDataFrame([(r.sample_id, r.target) for r in rows], "sample_id long, target int")
    want, got = counts(prepare_splits(plain, group=()).collect()), counts(rows)
    assert all(abs(got[cell] - want[cell]) <= (3 * largest if largest > 1 else 0) for cell in want | got)


def split(spark, rows):
    samples = spark.createDataFrame(rows, "sample_id long, target int, group_id long")
    found = split_groups(Steps(spark, "test"), samples).collect()
    assert len(found) == len(rows)
    return found


def test_single_samples_follow_the_plain_counts(spark):
    check(spark, split(spark, [(i, i % 7 % 3, i) for i in range(533)]))
    check(spark, split(spark, [(1, 0, 1), (2, 2, 2)]))
    assert split(spark, []) == []


def test_groups_stay_whole(spark):
    draw = random.Random(4)
    for largest, classes in ((3, 1), (9, 4), (40, 4)):
        rows, group = [], 0
        while len(rows) < 1500:
            group, target = len(rows), draw.randrange(4)
            rows += [(len(rows) + i, (target + draw.randrange(classes) * (group % 3 == 0)) % 4, group) for i in range(draw.randint(1, largest))]
        check(spark, split(spark, rows))
    # One group holds a third of all samples.
    check(spark, split(spark, [(i, i % 2, 0 if i % 3 == 0 else i) for i in range(900)]))


def test_links_join_what_pairs_join(spark):
    draw, rows = random.Random(8), []
    for _ in range(12):  # made-up pictures, some of them equal, some a little or much changed
        base = [draw.randrange(30, 220) for _ in range(256)]
        for change in (0, 0, 1, 2, 3, 5, 7, 9):
            rows.append((len(rows), 16, 16, 1, bytes(v + draw.randint(-change, change) for v in base)))
    images = spark.createDataFrame(rows, "sample_id long, height int, width int, channels int, pixels binary")
    steps = Steps(spark, "test")
    pictures = steps.keep(N.pictures(images, "sample_id"), "pictures")
    pairs = N.near_copies(pictures, "sample_id").selectExpr("sample_id a", "other_id b")
    joined = lambda links: sorted(tuple(r) for r in connected_components(steps, links).collect())
    assert joined(N.near_copy_links(steps, pictures, "sample_id")) == joined(pairs) != []


def test_copies_of_a_scan_never_leak(spark, data_root):
    rows = reviews.leak_free_splits(spark, os.path.join(data_root, "sf0.01")).collect()
    check(spark, rows)
    group = {r.sample_id: r.group_id for r in rows}
    assert all(g <= i and group[g] == g for i, g in group.items())
    pairs = reviews.near_copies_across_splits(spark, os.path.join(data_root, "sf0.01")).collect()
    assert pairs and all(group[p.sample_id] == group[p.other_id] for p in pairs)
    paths = defaultdict(set)
    for r in rows:
        paths[r.path].add(r.group_id)
    assert all(len(groups) == 1 for groups in paths.values())
