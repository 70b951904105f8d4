"""Fingerprints against a step-by-step walk and against known edits of made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from postlake.llm import fingerprints as fp
from postlake.llm.common import small_batches


def walked(text):
    """The same walk, one step at a time."""
    codes, digits, sampled = fp._codes(text), "", set(fp.sampled_steps()[:2000].tolist())
    coins, i, step, stay = fp.coins(), 0, 0, 0
    while i < len(text):
        if not stay:
            stay = int(coins[int(np.uint64(codes[i]) * fp.SPREAD >> np.uint64(40)) & 255, step % fp.PERIOD])
        if step in sampled:
            seen = np.uint64(0)
            for k in range(fp.CONTEXT):
                seen = fp._mix(np.array([seen + (codes[i + k] if i + k < len(codes) else np.uint64(0)) + np.uint64(k + 1)]))[0]
            digits += f"{int(seen >> np.uint64(40)) & 15:x}"
        step, stay = step + 1, stay - 1
        i += not stay
    return digits


@pytest.fixture(scope="module")
def texts():
    r = random.Random(3)
    return ["".join(r.choices("abcdefgh éñ日\n", k=n)) for n in (1, 2, 7, 40, 65, 300, 900, 2000, 2500)] + ["", "a" * 700]


@pytest.mark.filterwarnings("ignore:overflow")
@pytest.mark.parametrize("few,piece", [(40, 4_000_000), (0, 4_000_000), (2, 500)])
def test_fingerprints_match_single_steps(texts, monkeypatch, few, piece):
    monkeypatch.setattr(fp, "FEW", few)
    monkeypatch.setattr(fp, "PIECE", piece)
    assert fp.fingerprints(texts) == [walked(t) for t in texts]


def test_likeness_follows_edits():
    r = random.Random(5)
    made = ["".join(r.choices("abcdefghijklmnop qrstuvwxyz", k=r.randint(300, 4000))) for _ in range(200)]
    other = made[1:] + made[:1]
    plain = fp.fingerprints(made)

    def near(changed):
        return np.array([fp.likeness(a, b) for a, b in zip(plain, fp.fingerprints(changed))])

    def typo(t, at):
        return t[:at] + r.choice(["", "x", "yz"]) + t[at + 1:]

    assert (near(made) == 1).all() and near(other).mean() < 0.02
    half = near([a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(made, other)])
    assert 0.4 < half.mean() < 0.6 and (half > near(other)).mean() > 0.98
    assert np.median(near([typo(t, len(t) // 3) for t in made])) > 0.95
    assert np.median(near(["Inserted. " + t for t in made])) > 0.8
    assert fp.likeness("", "") == 1 and fp.likeness("", plain[0]) == 0


@pytest.mark.parametrize("tile_rows", [1000, 3])
def test_near_copies_are_grouped(spark, tile_rows):
    r = random.Random(6)
    made = ["".join(r.choices("abcdefghijklmnop qrstuvwxyz", k=n)) for n in (400, 1000, 1030, 3000, 9, 25, 130) for _ in range(4)]
    rows = [(i, t, "x") for i, t in enumerate(made)]
    rows += [(100 + i, t[:-8] + "the end.", "x") for i, t in enumerate(made[:16])]  # one edit near the end
    rows += [(200 + i, made[0][:-k] + "z" * k, "x") for i, k in enumerate(range(1, 12))] + [(300, made[5], "x"), (None, made[6], "x"), (301, None, "x"), (302, "", "x")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, band string")
    prints = fp.with_fingerprints(df, {"text": "fingerprint"}).drop("band")
    got = fp.near_copies(prints, tile_rows=tile_rows).collect()
    want = {i: i for i in range(28)} | {100 + i: i for i in range(16)} | {200 + i: 0 for i in range(11)} | {300: 5, None: 6, 301: 301, 302: 301}
    assert len(got) == len(rows) and {r["doc_id"]: r["copy_of"] for r in got} == want
    assert fp.near_copies(prints.limit(0)).collect() == []


def test_long_texts_reach_python_in_small_batches(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)

    def sizes():
        counted = spark.range(0, 2500, 1, 1).mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n bigint")
        return [r["n"] for r in counted.collect()]

    with small_batches(spark):
        assert sizes() == [1000, 1000, 500]
    assert spark.conf.get(key) == before and sizes() == [2500]
