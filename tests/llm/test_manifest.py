"""The manifest against a tree built in plain Python, over made-up documents."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from postlake.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, at int, tree string, received string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The top node, and the (left, right) siblings from every node to it."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
    top, above = climb([h(*run) for run in runs])
    return top, [[("".join(run[:i]), "".join(run[i + 1:]))] + above[r] for r, run in enumerate(runs) for i in range(len(run))]


def expected(rows, order):
    """Rows as (doc_id, source, lang, n_chars, text, received text)."""
    trees = defaultdict(list)
    for row in sorted(rows, key=order):
        trees[row[2]].append(row)
    langs = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    tops = {x: climb([leaf(r[:5]) for r in trees[x]]) for x in langs}
    root, over = climb([tops[x][0] for x in langs])
    out = []
    for x, upper in zip(langs, over):
        for row, path in zip(trees[x], tops[x][1]):
            node = leaf((*row[:4], row[5]))
            for a, b in path + upper:
                node = h(a, node, b)
            out.append((row[0], leaf(row[:5]), tops[x][0], root, h(*(t for pair in path + upper for t in pair)), node, node == root))
    return out


def run(spark, rows, parts=5):
    df = spark.createDataFrame([(*r[:5], 1, "x", r[5]) for r in rows], SCHEMA).repartition(parts)
    return sorted(map(tuple, manifest.merkle_manifest(df, "received").collect()), key=str)


def made_up(ids, seed=1):
    r = random.Random(seed)
    out = []
    for i in ids:
        text = r.choice([None, "", "é one", "Some Text", f"text {i}"])
        out.append((i, r.choice(["a", None, ""]), r.choices(["en", "de", None, "", "été"], [60, 10, 5, 1, 1])[0], r.choice([None, 3]), text,
                    r.choice([text, "other"])))
    return out


@pytest.mark.parametrize("ids", [[5], [-3, 0, 70, 2**62, -(2**62)], [i * i * (-1) ** i for i in range(9000)]])
def test_manifest_matches_a_plain_tree(spark, ids):
    rows = made_up(ids)
    assert run(spark, rows) == sorted(expected(rows, lambda r: r[0]), key=str)


def test_repeated_rows_and_ids(spark):
    rows = made_up(range(40)) + made_up([7] * 30, 2) + made_up([None] * 20, 3)
    rows += rows[:5] * 3
    got = run(spark, rows)
    assert [r[:5] for r in got] == [r[:5] for r in run(spark, rows[::-1], 3)]  # order and partitions don't matter
    assert sorted((r[0], r[1]) for r in got if r[0] is not None) == sorted((r[0], leaf(r[:5])) for r in rows if r[0] is not None)
    same = run(spark, [(*r[:5], r[4]) for r in rows])
    assert all(r[-1] for r in same) and {r[3] for r in same} == {got[0][3]}
    assert run(spark, rows[:-1])[0][3] != got[0][3]  # one repeated row less


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert manifest.merkle_manifest(df).collect() == []
