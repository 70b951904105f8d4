"""Source divergence against the same sums in plain Python and in SQL."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from postlake.llm.divergence import SOURCE_DIVERGENCE_SQL, source_divergence
from tests.helpers import duck_connect

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, lang string, source string, text string, term string, value int, n int"


def expected(rows, least_docs=3, top_terms=200):
    count, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang].add(source)
        count[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: shares(count[lang, s]) for s in sources}
        q = shares(sum((count[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(o, sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept)) for o in sources - {s}]
            terms = [(t, (p[s][t] - q[t]) ** 2 // q[t]) for t in kept if count[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, *x, i) for i, x in enumerate(found, 1) if part == "pair" or i <= top_terms]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(32, 4096), (2, 7)])
def test_divergence_matches_plain_sums(spark, blocks):
    """Made-up documents, among them nulls, repeated rows, one long text and sources without terms."""
    r = random.Random(4)
    words = ["".join(r.choices("abcXYZé日", k=r.randint(1, 4))) for _ in range(90)]
    rows = [(i, r.choice(["en", "de", None, ""]), r.choice(["a", "b", "c", "d", "É", None]),
             r.choice([" ", "1", "\n", "-"]).join(r.choices(words, range(1, 91), k=r.randint(0, 40)))) for i in range(160)]
    rows += rows[:9] + [(1, "en", "long", "Word " * 2_000_000), (2, "en", "none", None), (3, "xx", "a", "one"), (4, "xx", "b", "two"), (None, "yy", "a", "")]
    df = spark.createDataFrame([(*row, "x", 1, 2) for row in rows], SCHEMA).repartition(5)
    got = source_divergence(df, top_terms=15, group_block=blocks[0], term_block=blocks[1])
    assert sorted(map(tuple, got.collect())) == expected(rows, top_terms=15)
    assert source_divergence(df.limit(0)).collect() == []


def test_divergence_matches_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
    assert sorted(map(tuple, got.collect())) == sorted(duck_connect(folder).execute(SOURCE_DIVERGENCE_SQL).fetchall())
