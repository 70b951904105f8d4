"""Full licence texts, SPDX identifiers and repeated notices."""

import random

import pytest

from postlake.llm import licenses

SCHEMA = "doc_id bigint, text string, license string, start int"


def found(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    rows = licenses.scan_licenses(docs, **options).collect()
    return sorted((r["doc_id"], r["start"], r["end"], r["license"], r["coverage"]) for r in rows)


def test_full_texts_are_named_with_their_version(spark):
    full = {name: text.replace("[[", "").replace("]]", "") for name, text in licenses.full_texts().items()}
    r = random.Random(3)
    changed = {}
    for name, text in full.items():  # other line breaks, and after the title one word in fifty changed or inserted
        words = text.split()
        for i in range(20, len(words), 50):
            words[i] = r.choice(["changed", words[i] + " inserted words"])
        changed[name] = " ".join(words)
    rows = found(spark, ["é " * 30 + t for t in [*full.values(), *changed.values()]])
    assert [(r[0], r[3]) for r in rows] == list(enumerate([*full, *full]))
    assert all(r[4] == 1 for r in rows[:len(full)]) and all(r[4] >= 0.9 for r in rows)
    for (_, start, end, _, _), text in zip(rows, full.values()):
        assert start >= 60 and end - start > 0.95 * len(text.strip())


def test_an_unknown_version_is_not_taken_for_a_known_one(spark):
    text = licenses.full_texts()["GPL-3.0 text"].replace("[[", "").replace("]]", "")
    other = text.replace("GNU GENERAL PUBLIC LICENSE", "GNU OTHER PUBLIC LICENSE")  # made up for the test
    assert "GPL-3.0 text" not in {r[3] for r in found(spark, [other])}


def test_every_copy_of_a_notice_is_reported(spark):
    notice, clause = "Released under the MIT License.", licenses.TEMPLATES["MIT"]
    full = licenses.full_texts()["MIT text"]
    rows = found(spark, [f"{notice} {notice}\n{notice}", f"{clause}\n{clause}", f"{full}{full}\n\n{full}"])
    assert [(r[0], r[3]) for r in rows] == [(0, "MIT notice")] * 3 + [(1, "MIT")] * 2 + [(2, "MIT text")] * 3
    assert [r[1:3] for r in rows[:3]] == [(k * 32, k * 32 + 30) for k in range(3)]


@pytest.mark.parametrize("text, name", [
    ("# SPDX-License-Identifier: MIT", "MIT identifier"),
    ("/* SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0 */", "GPL-2.0-or-later WITH Classpath-exception-2.0 identifier"),
    ("é (SPDX-License-Identifier: (MIT OR Apache-2.0)).", "(MIT OR Apache-2.0) identifier"),
    ("The SPDX-License-Identifier line names the licence.", None),
    ("SPDX-License-Identifier:", None),
])
def test_spdx_identifiers(spark, text, name):
    rows = found(spark, [text, None, ""])
    assert [r[3] for r in rows] == ([name] if name else [])
    for _, start, end, _, _ in rows:
        assert text[start:end] == "SPDX-License-Identifier: " + name.removesuffix(" identifier")


def test_templates_of_ones_own(spark, tmp_path):
    (tmp_path / "House-1.txt").write_text("House Terms 1\n\nYou may read this text aloud to one guest at a time.")
    own = licenses.full_texts(tmp_path, {"House-1": "House Terms 1"})
    texts = ["HOUSE TERMS (1): you may read this text aloud to one guest at a time", "House Terms 2. You may read this text aloud to one guest at a time."]
    assert [(r[0], r[3]) for r in found(spark, texts, templates=own)] == [(0, "House-1 text")]
