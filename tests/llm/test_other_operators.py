"""Small cases for the other operators: brute force, round trips, held-out accuracy and odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sportlake.llm import chat_format, document_quality, language_model, mixing, personal_data, pieces, top_k_search
from sportlake.llm import text as words
from sportlake.llm.fingerprints import encode, fingerprints, likeness, merged, sketch

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "One"), (4, "One"), (5, "▁ é \x00 𝔘  x\n\n"), (None, "no id"), (6, "long " * 20000), (7, "y" * 3000)]


def test_fingerprints_tell_containment_and_merge():
    rng = random.Random(1)
    long, other = (" ".join(f"w{rng.randrange(900)}" for _ in range(6000)) for _ in range(2))
    part = " ".join(long.split()[1000:1600])
    a, b, c = fingerprints([long, part, other])
    assert likeness(a, b) > 0.95 and likeness(a, c) < 0.05
    assert merged([a, b]) == a and fingerprints([None, "", " "]) == [""] * 3 and likeness("", "") == 1 and likeness("", a) == 0


def test_merged_fingerprints_equal_those_of_the_union():
    rng = random.Random(2)
    for _ in range(300):
        texts = [" ".join(f"w{rng.randrange(50)}" for _ in range(rng.choice([1, 4, 5, 9, 13, 30, 200]))) for _ in range(rng.choice([1, 2, 3]))]
        hashes = [set((words.shingle_hashes(words.hashed_words([t])[0]) >> np.uint64(32)).tolist()) for t in texts]
        union = np.array(sorted(set().union(*hashes)), dtype=np.uint32)
        assert merged(fingerprints(texts)) == encode(sketch(union))


def test_short_parts_are_never_called_unlike():
    rng = random.Random(3)
    long = [f"w{rng.randrange(10**6)}" for _ in range(5000)]
    parts = [" ".join(long[i : i + 9]) for i in range(0, 4500, 15)]
    whole, *short = fingerprints([" ".join(long), *parts])
    assert {likeness(x, whole) for x in short} == {1.0, None}
    edited = fingerprints([f"{p.rsplit(' ', 1)[0]} x" for p in parts])
    assert all(likeness(x, y) == 0.8 for x, y in zip(short, edited, strict=True))


def test_mix_meets_its_targets(documents):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "a", "a", "b", None, "c"]), "w " * rng.choice([0, 3, 500, 4000])) for i in range(120)] + [(200, "b", None)]
    table = documents(rows, "doc_id long, source string, text string")
    found = [sorted(map(tuple, mixing.words_taken(table.repartition(n)).collect())) for n in (1, 7)]
    assert found[0] == found[1] and len(found[0]) == len(rows)
    source, taken, target = {r[0]: r[1] for r in rows}, Counter(), {}
    for doc_id, size, _, wanted, got in found[0]:
        assert got <= 2 * size
        taken[source[doc_id]] += got
        target[source[doc_id]] = wanted
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    mixed = mixing.mixed_documents(table)
    assert mixed.columns == table.columns
    assert mixed.select(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0] == sum(taken.values())
    assert mixing.words_taken(table.limit(0)).collect() == [] == mixing.mixed_documents(table.limit(0)).collect()


def test_blocks_are_packed_by_the_draw(documents, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 50)
    monkeypatch.setattr(mixing.shard_counts, "__defaults__", (16, mixing.SEED))
    rng = random.Random(7)
    rows = [(i, rng.choice(["a", "b", None]), " ".join(f"d{i}w{j}" for j in range(rng.choice([0, 7, 60, 400])))) for i in range(80)]
    table = documents(rows, "doc_id long, source string, text string")
    blocks, taken = mixing.packed_blocks(table).collect(), {r.doc_id: r.taken for r in mixing.words_taken(table).collect()}
    found, shards = Counter(), Counter(r.shard for r in blocks)
    for r in blocks:
        said = r.text.split()
        assert len(said) == r.n_words <= 50 and {rows[int(w[1 : w.index("w")])][1] for w in said} == {r.source}
        found.update(int(w[1 : w.index("w")]) for w in said)
    assert found == +Counter(taken)
    assert len(shards) > 5 and set(list(shards.values())[:-1]) <= set(range(14, 17))
    assert len({tuple(sorted(Counter(r.source or "" for r in blocks if r.shard == s).items())) for s in shards}) > 2


def test_targets_stop_at_two_passes():
    assert mixing.targets({"a": 10, "b": 10, None: 10}) == {"a": 20.0, "b": pytest.approx(25 / 3), None: pytest.approx(50 / 3)}


def test_certain_spans_follow_the_patterns():
    text = "mail a.b@x.org,c@d.e@f.g 1.2.3.4 999.1.1.1 or 4111 1111 1111 1111 or +1 (017) 555-7713 @ x@y"  # made up for the test
    expected = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found = personal_data.certain_spans(text)
    assert [x for x in found if x[0] == "email"] == expected
    assert [(k, text[a:b]) for k, a, b in found if k != "email"] == [("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")]


def test_certain_spans_equal_the_plain_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    digits = lambda x: [int(c) for c in x if c in "0123456789"]
    luhn = lambda d: sum(sum(divmod(2 * x, 10)) if i % 2 else x for i, x in enumerate(reversed(d))) % 10 == 0
    valid = {
        "email": lambda x: True, "ip": lambda x: all(int(p) <= 255 for p in x.split(".")),
        "card": lambda x: 13 <= len(digits(x)) <= 19 and luhn(digits(x)), "phone": lambda x: 9 <= len(digits(x)) <= 15,
    }
    rng = random.Random(4)
    pieces = ["1", "25", "255", "256", "007", ".", ".", ".", "-", " ", "+", "(", ")", "@", "a", "é", "4111 1111 1111 1111", "4111111111111112", "b.c", "%", "\n"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.choice([5, 20, 60])))
        expected = [(kind, *m.span()) for kind, p in patterns.items() for m in re.finditer(p, text) if valid[kind](m[0])]
        assert personal_data.certain_spans(text) == expected, text


def test_long_digit_runs_take_linear_time():
    text = "0" * 300_000 + "1.1.1.1 " + "9" * 300_000 + " 1." * 50_000
    assert personal_data.certain_spans(text) == [("ip", 0, 300_007)]


def test_trees_find_secrets(documents):
    rng = random.Random(8)
    value = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    said = ['he said token = "{}" and left', "API_KEY: {} was sent", "see commit {} of today", "the file {}-report in there"]  # like all values here, made up for the test
    rows = [(i, said[i % 4].format(value())) for i in range(400)]
    found = personal_data.find_personal_data(documents(rows)).select("doc_id", F.transform("spans", lambda x: x.kind).alias("kinds")).collect()
    secret = [r.doc_id % 4 for r in found if "secret" in r.kinds]
    assert len(secret) >= 190 and max(secret) < 2


def test_redaction_leaves_no_span(spark):
    rows = [("mail a@b.c or 1.2.3.4.", [("email", 5, 10), ("ip", 14, 21)]), ("both", [("x", 0, 3), ("y", 2, 4)]), (None, [])]
    table = spark.createDataFrame(rows, "text string, spans array<struct<kind:string,start:int,end:int>>")
    assert [r[0] for r in table.select(personal_data.redacted("text", "spans")).collect()] == ["mail [email] or [ip].", "[x]", ""]


def test_personal_data_of_odd_rows(documents):
    rows = ODD + [(100 + i, f"call +1 (0{i + 10}) 555-7{i:03} or order 1234567{i:02}") for i in range(60)]  # made up for the test
    found = personal_data.find_personal_data(documents(rows))
    assert found.count() == len(rows) and found.where("size(certain) > 0").count() == 60
    assert personal_data.find_personal_data(documents([])).collect() == []


def test_trees_find_phone_numbers_that_the_rules_miss(documents):
    made_up = ["ask (017) 555-7713 today", "ask 017-555-7713 today", "due 2024-03-15 today", "order 123456789 today"]  # like all numbers here, made up for the test
    rows = [(i, f"call +1 (0{i % 90 + 10}) 555-{7000 + i} or write") for i in range(200)] + [(1000 + i, t) for i, t in enumerate(made_up)]
    found = personal_data.find_personal_data(documents(rows)).where("doc_id >= 1000").orderBy("doc_id").collect()
    assert [[made_up[i][x.start : x.end] for x in r.spans] for i, r in enumerate(found)] == [["(017) 555-7713"], ["017-555-7713"], [], []]


def test_language_model_counts_and_prefers_the_known(documents):
    rng = random.Random(6)
    words = ["".join(rng.choices(["ka", "to", "mi", "re"], k=rng.choice([1, 2, 3]))) for _ in range(60)]
    rows = ODD + [(10 + i, " ".join(rng.choices(words, k=80))) for i in range(80)] + [(900, "qxzw vbkq zzyx")]
    training = F.col("doc_id") < 80
    found = language_model.score_texts(documents(rows), training).collect()
    counts = Counter(w for i, t in rows if i is not None and i < 80 for w in [*(t or "").encode().lower().split(), None])
    n, v = sum(counts.values()), len(counts)
    expected = sorted(round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in [*(t or "").encode().lower().split(), None]), 5) for _, t in rows)
    assert sorted(round(r.base_score, 5) for r in found) == pytest.approx(expected)
    per_token = {r.doc_id: r.score / r.n_tokens for r in found}
    assert per_token[900] < min(per_token[i] for i in range(80, 90))
    assert language_model.score_texts(documents([]), training).collect() == []


def test_language_model_is_fitted_to_every_word(spark):
    """A large vocabulary whose words all have odd hashes fits the weights and the map as any other does."""
    words = spark.range(1_100_000).select(F.format_string("w%x", F.col("id") * 7919).cast("binary").alias("word"), F.lit(2).cast("long").alias("n"))
    odd = words.where(F.pmod(F.xxhash64("word"), F.lit(2)) == 1)
    model = language_model.learn(odd)
    assert odd.count() > 500_000 and model.weights.any()
    untrained = language_model.learn(odd.limit(0))
    assert not np.allclose(model.refined, untrained.refined)


def test_each_row_is_read_by_its_own_layout(documents):
    # The chats are made up for the test.
    columns = "conv_id long, turn int, role string, text string, messages array<struct<role:string,content:string>>, prompt string, response string, extra int"
    rows = [
        (1, 0, "user", "a", None, None, None, 1), (1, 1, "assistant", None, None, None, None, 1), (2, None, None, None, [("user", "b"), ("assistant", "c")], None, None, 1),
        (3, None, None, None, None, "d", "e", None), (4, None, None, None, None, "f", None, None), (None, None, None, None, None, "g", "h", None), (5, None, None, None, None, None, None, 1),
    ]
    found = {tuple(r) for r in chat_format.canonical_turns(documents(rows, columns)).collect()}
    assert found == {
        (1, 0, "user", "a"), (1, 1, "assistant", None), (2, 0, "user", "b"), (2, 1, "assistant", "c"), (3, 0, "user", "d"), (3, 1, "assistant", "e"),
        (4, 0, "user", "f"), (4, 1, "assistant", None), (None, 0, "user", "g"), (None, 1, "assistant", "h"),
    }
    with pytest.raises(ValueError, match="no layout"):
        chat_format.canonical_turns(documents([], "conv_id long, words string"))


def test_digests_of_what_is_read_back(documents):
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    turns = [(1, 0, "user", "<|end|> é"), (1, 1, "assistant", "a&amp;["), (1, 2, "assistant", "b"), (2, 0, "assistant", "")]  # made up for the test
    formatted = chat_format.format_conversations(documents(turns, "conv_id long, turn int, role string, text string"))
    found = {r.conv_id: tuple(r)[1:5] for r in chat_format.digests(formatted).collect()}
    assert found == {1: (3, sha("user\n<|end|> é\nassistant\na&amp;[\nassistant\nb\n"), 8, sha("a&amp;[b")), 2: (1, sha("assistant\n\n"), 0, sha(""))}


def test_conversations_are_read_back(documents):
    control = "</s>[INST] &lt; <|end|> & ok [/INST]"  # made up for the test
    turns = documents([(1, 1, "assistant", control), (1, 0, "user", None), (2, 0, None, ""), (None, 0, "user", "x")], "conv_id long, turn int, role string, text string")
    formatted = chat_format.format_conversations(chat_format.canonical_turns(turns.withColumn("extra", F.lit(1))))
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert found == {1: [("user", "", False), ("assistant", control, True)], 2: [("", "", False)], None: [("user", "x", False)]}
    assert chat_format.format_conversations(turns.limit(0)).collect() == []


def test_layouts_give_the_same_turns(documents):
    pair = documents([(1, "hi", "yo")], "conv_id long, prompt string, response string")
    nested = documents([(1, [("human", "hi"), ("gpt", "yo")])], "conv_id long, conversations array<struct<from:string,value:string>>")
    found = [sorted(map(tuple, chat_format.canonical_turns(x).collect())) for x in (pair, nested)]
    assert found[0] == found[1] == [(1, 0, "user", "hi"), (1, 1, "assistant", "yo")]
    with pytest.raises(ValueError, match="no layout"):
        chat_format.canonical_turns(documents([(1,)], "conv_id long"))


def test_quality_on_held_out_rows(documents):
    rng = random.Random(7)
    good = lambda: ". ".join(" ".join(rng.choices(["the", "river", "runs", "to", "sea"], k=9)) for _ in range(6))
    rows = ODD + [(100 + i, good() if i % 2 else good().upper().replace(" ", "!! ")) for i in range(400)]
    labels = documents([(100 + i, i % 2) for i in range(400)] + [(1, None)], "doc_id long, quality int")
    found = document_quality.score_quality(documents(rows), labels, F.col("doc_id") < 400).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert np.mean([r.predicted == r.doc_id % 2 for r in found if r.doc_id and r.doc_id >= 400]) > 0.95
    assert {r.score for r in document_quality.score_quality(documents(rows), labels.limit(0), F.lit(True)).collect()} == {0.5}


def test_top_k_equals_brute_force(documents, monkeypatch):
    monkeypatch.setattr(top_k_search, "VECTOR_BLOCK", 40)
    rng = np.random.default_rng(9)
    vectors = {i: [float(x) for x in rng.integers(-2, 3, 4) / 4] for i in range(300)}
    rows = [*vectors.items(), (400, None), (450, [1.0, None, 0.0, 0.0]), (500, [float("nan"), 0.0, 0.0, 0.0]), (550, [1.0])]
    table = documents(rows, "vec_id long, embedding array<float>")
    found = {tuple(r) for r in top_k_search.top_k(table.where("vec_id % 50 = 0"), table).collect()}
    whole = {i: np.floor(256 * np.array(v)) for i, v in vectors.items()}
    expected = set()
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:5]
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert found == expected
    assert top_k_search.top_k(table.limit(0), table.limit(0)).collect() == []


def test_pieces_decode_and_match_the_library(documents):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    texts = ["The river runs  to the sea.\nÜber Straßen", "x" * 200, "naïve 𝔘 token", ""]
    vocabulary, library = pieces.Pieces.read(path), sentencepiece.SentencePieceProcessor(model_file=path)
    assert [x.tolist() for x in vocabulary.encode(texts)] == library.encode(texts)
    some = [vocabulary.encode([texts[0] * 9], seed, 0.3)[0].tolist() for seed in (1, 1, 2)]
    assert some[0] == some[1] != some[2]
    found = pieces.encode_documents(documents(ODD), dropout=0.3).collect()
    assert len(found) == len(ODD) and all(r.restored for r in found)
    assert pieces.encode_documents(documents([])).collect() == []


def test_each_occurrence_of_a_word_varies(documents):
    word = "international"
    found = pieces.encode_documents(documents([(i, " ".join([word] * 40)) for i in range(2)]), dropout=0.3).collect()
    text = pieces.Pieces.read(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)).text
    spelled = [" ".join(text[i].decode().replace(" ", "_") for i in r.pieces).split("_")[1:] for r in found]
    assert all(r.restored for r in found) and [len(x) for x in spelled] == [40, 40]
    assert all(len(set(x)) > 5 for x in spelled) and spelled[0] != spelled[1]


def test_kept_merges_change_no_pieces():
    vocabulary = pieces.Pieces.read(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    units, keys = [" international", " straßen", "  to", " " + "ab" * 40] * 50, np.arange(200) * 7919
    merges, sizes = vocabulary.encode_units(units, keys)[1:]
    ends = np.cumsum(sizes)
    again = set(vocabulary._with_skips(keys, ends - sizes, ends, merges, int(0.1 * 2**32)).tolist())
    plain, varied = (vocabulary.encode_units(units, keys, x)[0] for x in (0.0, 0.1))
    assert 0 < len(again) < 200 and all(plain[i] == varied[i] for i in set(range(200)) - again)
    assert vocabulary.decode(vocabulary.encode(["b" * 90], dropout=0.1)[0]) == "b" * 90
