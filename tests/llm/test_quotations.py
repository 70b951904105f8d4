"""Quotation and abuse told apart, and terms found by automaton and by plain edit distance.  All sentences are made up."""

import random

import numpy as np
import pytest

from postlake.llm.toxicity import Lexicon, find_terms, is_quoted, learn_lexicon


@pytest.mark.parametrize("text,quoted", [
    ("You're a badword and that's it", False), ('"Hi." Shut up you badword now. "Bye."', False), ("it's the dogs' badword, isn't it", False),
    ('a sign reads "you badword" there', True), ("a sign reads \u2018you badword\u2019 there", True), ("im Text steht \u201eihr badword\u201c so", True),
    ("im Text steht \u00bbihr badword\u00ab so", True), ("le mot \u00ab badword \u00bb est ici", True), ("(\"badword\")", True), ("'badword'", True),
    ('the "nice" badword of "yours"', False), ('it reads "one\nbadword" there', False), ("badword", False)])
def test_paired_marks_are_quotations(text, quoted):
    at = text.index("badword")
    assert is_quoted(text, at, at + 7) is quoted


def distance(a, b):
    """Insertions, deletions and replacements between two words."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_agrees_with_edit_distance():
    r = random.Random(2)
    terms = ["".join(r.choices("abcd", k=r.randint(6, 9))) for _ in range(40)]
    lexicon = Lexicon(terms)
    for _ in range(3000):
        word = list(r.choice(terms))
        for _ in range(r.randint(0, 2)):
            at = r.randrange(len(word))
            word[at:at + r.randint(0, 1)] = r.choice(["", "a", "b", "e"])
        word = "".join(word)
        nearest = min(distance(word, t) for t in terms)
        assert lexicon.match(word) == (nearest if nearest <= 1 else None), word


def test_short_terms_are_learned_and_found_exactly(spark):
    """Made-up terms of three letters and of one or two characters."""
    short = ["zog", "坏人", "坏"]
    toxic = [(1, f"one{i} {short[i % 3]} two{i} three{i} four{i} five{i}") for i in range(60)]
    clean = [(0, f"one{i} dog two{i} three{i} four{i} five{i}") for i in range(60, 260)]
    terms = learn_lexicon(spark.createDataFrame(toxic + clean, "label int, text string"))
    assert set(short) <= set(terms)
    data = np.frombuffer("A ZOG, zo dog zogs; 坏人 坏 好人".encode(), np.uint8)
    _, start, end, edits = find_terms(Lexicon(short), data, np.array([0, len(data)]), {})
    assert [data[a:b].tobytes().decode() for a, b in zip(start, end)] == ["ZOG", "坏人", "坏"] and not edits.any()
