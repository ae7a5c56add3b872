"""Near-duplicate groups against all pairs compared by brute force."""

from __future__ import annotations

import random
import re

from sportlake.llm.near_duplicates import near_duplicates


def shingles(text):
    found = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def by_brute_force(rows):
    sets, label = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {(i, len(sets[i]), label[i], label[i] == i) for i in sets}


def test_groups_equal_brute_force(documents):
    rng, rows = random.Random(3), []
    vocabulary = [f"w{i}É" for i in range(400)]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([3, 5, 80, 200]))
        for edits in (0, 0, 1, 2, 3, 4, 6, 8):
            text = list(base)
            for _ in range(edits):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            rows.append((7 * len(rows) + 1, rng.choice([" ", "\n", "\t "]).join(text)))
    rows += [(5000, None), (5001, ""), (5002, " \n"), (5003, "One"), (5004, "oNE"), (5005, "long " * 30000)]
    found = near_duplicates(documents(rows))
    assert {tuple(r) for r in found.collect()} == by_brute_force(rows)


def test_large_group_of_different_copies_is_one_component(documents):
    rng = random.Random(4)
    base = [f"t{i}" for i in range(300)]
    rows = [(i, " ".join([*base[: 40 + i % 7], f"x{rng.random()}", *base[41 + i % 7 :]])) for i in range(700)]
    assert {r.component_id for r in near_duplicates(documents(rows)).collect()} == {0}


def test_empty_table_null_ids_repeats_and_extra_columns(documents):
    columns = "id long, doc_id long, text string, component string, bucket int, registers int"
    assert near_duplicates(documents([], columns)).collect() == []
    rows = [(1, None, "a b c d e f", "", 1, 1), (2, 4, "a b c d e f", None, 1, 1), (2, 4, "a b c d e f", None, 1, 1)]
    found = sorted(map(tuple, near_duplicates(documents(rows, columns)).collect()), key=str)
    assert found == [(4, 2, 4, True), (4, 2, 4, True), (None, 2, None, True)]
