"""Changed benchmark items in made-up texts, for every allowed number of edits."""

import numpy as np

from tempora.llm.leaks import Items


def test_items_are_found_wherever_they_are_changed():
    draw = np.random.default_rng(2)
    new = lambda n: draw.integers(1, 1 << 63, n, dtype=np.uint64)
    missed = []
    for length in (5, 10, 20, 30, 40):
        for edits in range(length // 5 + 1):
            for place in range(length - edits + 1):
                item = new(length)
                scattered = draw.permutation(length)[:edits]
                for where in (np.arange(place, place + edits), scattered):
                    changed = item.copy()
                    changed[where] = new(edits)
                    text = np.concatenate([new(50), changed, new(50)])
                    found = Items([7], [item]).find(text, np.array([0, len(text)]))
                    if [leak[:2] for leak in found.get(0, [])] != [(7, edits)]:
                        missed.append((length, edits, where.tolist()))
    assert missed == []
