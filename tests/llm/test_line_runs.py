"""Deleted line runs against a search of every run by brute force."""

from __future__ import annotations

import random

from sportlake.llm.line_runs import delete_repeated_lines


def by_brute_force(rows, min_words):
    """Delete what lies in a shortest run of enough words that has an earlier copy."""
    lines = {i: [(k, x) for k, x in enumerate(t.split("\n")) if x.split()] for i, t in rows if t is not None}
    seen, gone = set(), {i: set() for i in lines}
    for i in sorted(lines):
        for a in range(len(lines[i])):
            words = 0
            for b in range(a, len(lines[i])):
                words += len(lines[i][b][1].split())
                if words >= min_words:
                    run = tuple(x for _, x in lines[i][a : b + 1])
                    if run in seen:
                        gone[i] |= set(range(lines[i][a][0], lines[i][b][0] + 1))
                    seen.add(run)
                    break
    return {(i, None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone[i]), len(gone[i]) if i in gone else 0) for i, t in rows}


def test_deletions_equal_brute_force(documents):
    rng = random.Random(2)
    lines = [" ".join(f"w{rng.randrange(50)}" for _ in range(rng.choice([1, 2, 5, 9]))) for _ in range(25)] + ["", " "]
    passages = [rng.choices(lines, k=rng.choice([2, 5, 12, 30])) for _ in range(8)]
    rows = [(3 * i, "\n".join(x for _ in range(3) for x in (*rng.choice(passages), f"own {i} {rng.random()}"))) for i in range(40)]
    rows += [(500, None), (501, ""), (502, "\n\n"), (503, "word " * 60), (504, "word " * 60), (505, "\n".join(["same line here"] * 90))]
    for min_words in (12, 50):
        found = {tuple(r) for r in delete_repeated_lines(documents(rows), min_words).collect()}
        assert found == by_brute_force(rows, min_words)


def test_columns_stay_and_an_empty_table_is_empty(documents):
    columns = "place int, doc_id long, text string, n_chars int, deleted_lines string"
    assert delete_repeated_lines(documents([], columns)).collect() == []
    text = "a b c " * 20
    rows = [(1, 1, text, 120, "x"), (2, 2, text, 120, None), (3, None, text, 120, None)]
    found = delete_repeated_lines(documents(rows, columns))
    assert found.columns == ["place", "doc_id", "text", "n_chars", "deleted_lines"]
    assert {r.place: (r.n_chars, r.deleted_lines) for r in found.collect()}[2] in {(0, 1), (120, 0)}
