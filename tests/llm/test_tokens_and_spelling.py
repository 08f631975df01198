"""Spelling variants, aligned tokenizers and packed sequences against brute force.  All texts are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from firecube.llm.alignment import aligned_tokens, alignment_statistics, default_pieces, pieces
from firecube.llm.byte_pairs import byte_pairs, default_vocabulary, read_model
from firecube.llm.columns import LARGE_ROWS, stage
from firecube.llm.packing import balance, fill_windows, pack_documents
from firecube.llm.spelling import letter_runs, spelling_forms

# NULL, empty and blank texts, strings of control tokens, a piece mark, long runs without and of spaces, repeated rows.
ODD = [(1, None), (2, ""), (3, " "), (4, "  a"), (5, "▁x"), (6, "<s> </s> <|endoftext|> <0x41>"), (7, "é🎉日本語 " * 50),
       (8, "a" * 5000), (9, "\n\n\t x\r\n"), (10, " " * 20000), (11, "\x00a"), (12, "the end"), (12, "the end"), (None, "the end")]


def prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice(["ti", "on", "er", "th", "é", "q"]) for _ in range(rnd.randrange(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [*ODD, *((100 + i, prose(i, n)) for i, n in enumerate([5, 50, 700, 700, 2500, *range(40, 140)]))]
    return spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id bigint, text string, ids string, n int").repartition(3)


def is_near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_forms_equal_brute_force(spark):
    rnd, words = random.Random(1), Counter()
    for stem in ["harmonia", "harmonie", "étincelle", "aaaaaaaa", "abababab"]:
        words[stem] += 400
        for _ in range(60):
            i, letter = rnd.randrange(len(stem)), rnd.choice("abéz")
            words[rnd.choice([stem[:i] + stem[i + 1:], stem[:i] + letter + stem[i:], stem[:i] + letter + stem[i + 1:]])] += rnd.choice([1, 2, 30])
    words |= {"harmoniaz": 30, "harmoniazz": 2, "x" * 100_000: 2, "x" * 100_001: 30, "short": 9}
    words |= {"ab" * 300: 2, "ab" * 299 + "b": 3, "ab" * 200 + "c" + "ab" * 100: 4, "ab" * 200 + "cb" + "ab" * 99: 5, "b" + "ab" * 299: 6}
    rows = spark.createDataFrame(list(words.items()), "word string, times int").select(
        "word", F.explode(F.sequence(F.lit(1), "times")).alias("n")).unionByName(
        spark.createDataFrame([(None, 1)] * 3, "word string, n int"))
    got = {r.word: r for r in spelling_forms(rows).collect()}
    kept = {w: n for w, n in words.items() if n >= 2 and len(w) >= 7}
    near = {w: [v for v in kept if is_near(v, w)] for w in kept}
    best = {w: min(near[w], key=lambda v: (-kept[v], v), default=None) for w in kept}
    form = {w: v if v and kept[v] >= 10 * kept[w] else None for w, v in best.items()}
    assert set(got) == set(kept)
    for w, r in got.items():
        root = w
        while form[root]:
            root = form[root]
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (kept[w], len(near[w]), form[w], kept.get(form[w]), root)
    assert got["harmoniazz"].root == "harmonia" and got["harmoniazz"].form == "harmoniaz"
    assert spelling_forms(rows.limit(0)).count() == 0


def test_letter_runs(spark):
    row = spark.createDataFrame([("ÀBC×d 1x_Œuvre", None)], "a string, b string").select(letter_runs(F.col("a")), letter_runs(F.col("b"))).first()
    assert tuple(row) == (["Àbc×d", "x", "uvre"], [])


def test_alignment_equals_brute_force(docs):
    a, b = byte_pairs(read_model(default_vocabulary())), pieces(read_model(default_pieces()))
    of_a = {i: t for t, i in a.ranks.items()}
    want, linked, held = [], [], Counter()
    for key, text in docs.select("doc_id", "text").collect():
        left = a.encode(f" {text}").tolist() if text else []
        right = b.encode(text).tolist() if text else []
        if b"".join(b.bytes[i] for i in right) != f" {text}".encode():
            left = right = []
        ends = [set(np.cumsum([len(t[i]) for i in ids]).tolist()) for t, ids in ((of_a, left), (b.bytes, right))]
        groups, cuts = defaultdict(lambda: ([], [])), sorted(ends[0] & ends[1])
        for side, (table, ids) in enumerate(((of_a, left), (b.bytes, right))):
            at = 0
            for i in ids:
                at += len(table[i])
                groups[next(c for c in cuts if c >= at)][side].append(i)
        links = Counter((x, y) for g in groups.values() for x in g[0] for y in g[1])
        held.update(links.keys())
        linked.append(links)
        written = ";".join("|".join(",".join(map(str, side)) for side in groups[c]) for c in cuts)
        want.append((key, len(left), len(right), len(cuts), written))
    most = {x: max(n for (y, _), n in held.items() if y == x) for x, _ in held}
    expected = Counter((*w[:4], sum(k.values()), sum(n for p, n in k.items() if held[p] == most[p[0]]),
                        sum(n * held[p] for p, n in k.items())) for w, k in zip(want, linked))
    got = alignment_statistics(docs).drop("groups_sha256").collect()
    assert Counter(tuple(r) for r in got) == expected
    assert Counter(tuple(r) for r in aligned_tokens(docs).collect()) == Counter((w[0], w[4]) for w in want)
    assert alignment_statistics(docs.limit(0)).count() == 0


def test_alignment_never_gathers_pairs_of_many_blocks(spark, docs):
    plan = alignment_statistics(docs)._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "collect_list" not in plan
    empty = alignment_statistics(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"))
    assert sorted(map(tuple, empty.collect())) == [(i, 0, 0, 0, 0, 0, 0, "") for i in (1, 2)]


def test_large_rows_are_stored_in_small_groups(spark):
    # Ten rows of 8 MB: a reader holds a whole group of rows at once.
    rows = spark.range(0, 10, 1, 1).select(F.transform(F.sequence(F.lit(1), F.lit(1_000_000)), lambda i: F.xxhash64(i, "id")).alias("x"))
    path = stage(rows, "large-rows", **LARGE_ROWS).inputFiles()[0]
    footer = pq.ParquetFile(path.removeprefix("file://")).metadata
    assert max(footer.row_group(i).num_rows for i in range(footer.num_row_groups)) <= 3


def test_every_token_is_packed_once(docs):
    encoder = byte_pairs(read_model(default_vocabulary()))
    ids = {key: np.append(encoder.encode(text or ""), 0).astype("<u4").tobytes() for key, text in docs.select("doc_id", "text").collect()}
    rows = pack_documents(docs, length=256).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.ids == ids[r.doc_id][4 * r.start:4 * (r.start + r.length)] and r.length > 0 and 4 * r.doc_tokens == len(ids[r.doc_id])
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.start, r.length))
    for places in sequences.values():
        places.sort()
        assert places[0][0] == 0 and sum(places[-1]) <= 256
        assert all(sum(p) == q[0] for p, q in zip(places, places[1:]))
    for key, spans in texts.items():
        copies = 2 if key == 12 else 1
        assert 4 * sum(length for _, length in spans) == copies * len(ids[key]) and len(set(spans)) * copies == len(spans)
    assert set(texts) == set(ids)
    assert sum(r.length for r in rows) > 0.97 * 256 * len(sequences)
    assert pack_documents(docs.limit(0)).count() == 0


def test_windows_are_near_equal_and_never_too_full():
    rnd = random.Random(2)
    sizes = [rnd.randrange(1, 100) for _ in range(600)]
    sums = np.bincount(balance(sizes, 20), weights=sizes)
    assert sums.sum() == sum(sizes) and sums.max() - sums.min() <= 2
    # Sizes above half of the capacity fit only one to a window, so the count has to rise.
    assert sorted(np.bincount(fill_windows([60] * 9, 100)).tolist()) == [1] * 9


def test_fast_and_plain_encoders_agree():
    encoder, rnd = byte_pairs(read_model(default_vocabulary())), random.Random(3)
    for _ in range(3000):
        text = "".join(chr(rnd.choice([32, 10, rnd.randrange(32, 127), rnd.randrange(0x3000), rnd.randrange(0xE000, 0x110000)])) for _ in range(9))
        assert encoder.encode(text).tolist() == encoder._plain.encode(text, add_special_tokens=False).ids
