"""Windows that many benchmark items share are searched once, with the same result."""

from __future__ import annotations

import random

import numpy as np

from roastline.llm.contamination import BenchmarkWords


def brute_force(items, text, window):
    """The items found in ``text`` and the words of the longest match that begins with a whole window."""
    words, held, longest = text.split(), set(), 0
    for number, item in items:
        own = item.split()
        size = min(window, len(own))
        for a in range(len(own) - size + 1 if own else 0):
            for b in range(len(words)):
                same = 0
                while a + same < len(own) and b + same < len(words) and own[a + same] == words[b + same]:
                    same += 1
                if same >= size:
                    held.add(number)
                    longest = max(longest, same)
    return sorted(held), longest


def test_items_and_longest_matches_equal_brute_force():
    rnd = random.Random(3)
    draw = lambda most: " ".join(rnd.choice("abc") for _ in range(rnd.randrange(most)))
    for _ in range(60):
        items = [(f"{i:02}", draw(12)) for i in range(12)]
        texts = [draw(25) + rnd.choice(["", " z " + draw(9)]) for _ in range(6)]
        found = BenchmarkWords(items, 4).find([t.encode() for t in texts])
        assert [(held, longest) for _, _, held, longest in found] == [brute_force(items, t, 4) for t in texts]


def test_many_items_with_one_window_keep_the_search_small():
    # Made-up items: equal ones, and ones that begin with the same instruction.
    opening = "choose the one right answer to the question given below now"
    items = [(f"a{i}", "yes") for i in range(800)] + [(f"b{i}", f"{opening} number {i}") for i in range(800)]
    index = BenchmarkWords(items)
    text = " ".join(["yes"] * 4000 + [opening, "number 7"] * 300)
    numbers = np.array([*map(index.words.get, text.encode().split()), 0])
    assert len(index.search(numbers)[0]) < 6000
    (n_words, spans, held, longest), = index.find([text.encode()])
    assert (n_words, len(held), longest) == (4000 + 13 * 300, 1600, 13) and spans == [{"start": 0, "end": n_words}]
