"""Made-up words stand for abusive terms in these tests."""

import random
from functools import cache

from quarry.llm import toxicity

USE = toxicity.Use(0.0, 5.0)


def matcher(*terms):
    return toxicity.Matcher(toxicity.Lexicon([toxicity.Term(t.rstrip("*"), t.endswith("*"), USE, USE) for t in terms]))


def edits(a, b):
    @cache
    def between(i, j):
        if not i or not j:
            return i + j
        return min(between(i - 1, j) + 1, between(i, j - 1) + 1, between(i - 1, j - 1) + (a[i - 1] != b[j - 1]))

    return between(len(a), len(b))


def test_matches_equal_edit_distances_to_every_term():
    pick, terms = random.Random(5), ["abcab", "abc", "bcabca*", "ccccc", "cabab*", "aa*"]
    automaton = matcher(*terms)
    for _ in range(4000):
        word = "".join(pick.choices("abc", k=pick.randint(1, 10)))
        wanted = []
        for number, term in enumerate(terms):
            text = term.rstrip("*")
            ends = range(len(word) + 1) if term.endswith("*") else [len(word)]
            closest = min(edits(text, word[:end]) for end in ends)
            if closest <= (1 if len(text) >= 5 else 0):
                wanted.append((closest, number))
        assert automaton.match(word) == min(wanted, default=None), word


def test_reported_speech_ends_with_its_sentence():
    for text, weight in (("She said hello and left. You grumpf", 1.0), ("She said you are a grumpf", toxicity.QUOTED),
                         ("Go! He called me a grumpf.", toxicity.QUOTED), ("he wrote it\nyou grumpf", 1.0),
                         ("„Ja“, sagte er. Du grumpf", 1.0), ("At 3.15 he said grumpf", toxicity.QUOTED)):
        assert [w for _, _, w in matcher("grumpf").matches(text)[1]] == [weight], text
