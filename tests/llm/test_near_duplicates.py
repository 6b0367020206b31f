"""Groups of near copies against comparing all pairs; all texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from donorlake.llm import near_duplicates


def shingle_set(text: str | None) -> frozenset:
    found = re.findall("[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return frozenset(tuple(found[i:i + 5]) for i in range(max(len(found) - 4, min(len(found), 1))))


def plain_components(rows: list[tuple], percent: int) -> list[tuple]:
    sets = [shingle_set(t) for _, t in rows]
    part = list(range(len(rows)))

    def root(i: int) -> int:
        while part[i] != i:
            i = part[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= percent * len(sets[i] | sets[j]):
                part[root(i)] = root(j)
    least: dict[int, int] = {}
    for i, (doc_id, _) in enumerate(rows):
        least[root(i)] = min(least.get(root(i), doc_id), doc_id)
    return sorted((rows[i][0], len(sets[i]), least[root(i)], rows[i][0] == least[root(i)]) for i in range(len(rows)))


def edited(draw: random.Random, text: list[str], edits: int) -> list[str]:
    out = list(text)
    for _ in range(edits):
        at = draw.randrange(len(out))
        how = draw.random()
        out[at:at + 1] = [] if how < 0.2 else [f"n{draw.randrange(10 ** 9)}"] if how < 0.8 else [out[at], "more"]
    return out


def made_up_rows(seed: int) -> list[tuple]:
    """Groups of edited copies, with and without their origin, from barely changed to just too different."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdefg") for _ in range(4))
    texts = []
    for group in range(8):
        origin = [word() for _ in range(draw.choice([12, 60, 200, 400]))]
        texts += [origin] * (group % 2)
        for _ in range(25):
            texts.append(edited(draw, origin, draw.randint(0, max(1, len(origin) // 30))))
    texts += [edited(draw, texts[-1], 2) for _ in range(10)]
    rows = [(draw.randrange(10 ** 12), " ".join(t)) for t in texts]
    return [*rows, (5, "One two"), (6, "one  two"), (7, ""), (8, None), rows[3], (rows[4][0], rows[60][1])]


@pytest.mark.parametrize("percent", [85, 80])
def test_components_match_comparing_all_pairs(spark, percent):
    rows = made_up_rows(percent)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), percent)
    assert sorted(map(tuple, found.collect())) == plain_components(rows, percent)


def test_rows_without_id_follow_their_copies(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(4, text), (None, text), (None, "something else in here, alone"), (None, None)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.n_shingles, r.doc_id, r.component_id, r.kept) for r in found), key=str) == \
        sorted([(36, 4, 4, True), (36, None, 4, False), (1, None, None, True), (0, None, None, True)], key=str)
