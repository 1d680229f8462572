"""Repetition counts, periodic runs and whitened vectors against brute-force versions. All texts are made up."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.llm import periodic_runs, repetition, whitening
from patronage.llm.words import BatchWords

WORD = re.compile("[^\x20\x09-\x0d]+")
ODD_TEXTS = ["", " \n\t ", "one", "é é\x85é 中文\n中文\n\n 中文", "a b c a b c a b c\n" * 3, "#x# <y> $5\n#x# <y> $5", "\x1c \x0b a\x0cb"]


def random_texts(n, seed):
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        words = [rng.choice("abcdefghijklmnop"[: rng.choice([1, 2, 4, 16])]) for _ in range(rng.choice([4, 30, 200]))]
        for _ in range(rng.randrange(3)):  # loops and copied passages
            a, b = rng.randrange(len(words)), rng.randrange(len(words))
            words[a:a] = words[min(a, b) : max(a, b)] * rng.choice([1, 5])
        texts.append("".join(w + rng.choice([" ", " ", " ", "\n"]) for w in words[:1500]))
    return texts


def brute_repetition(text):
    words = WORD.findall(text)
    chars = lambda ws: sum(map(len, ws))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    doubled = [line for i, line in enumerate(lines) if line in lines[:i]]

    def covered(length, first_too):
        grams = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        hit = {i + k for i, g in enumerate(grams) if (grams.count(g) > 1 if first_too else g in grams[:i]) for k in range(length)}
        return [words[i] for i in hit]

    return {
        "n_words": len(words),
        "word_chars": chars(words),
        "n_symbols": sum(text.count(c) for c in "#*$%&|<>"),
        "n_lines": len(lines),
        "n_dup_lines": len(doubled),
        "dup_line_chars": sum(chars(WORD.findall(line)) for line in doubled),
        "n_repeat_words": len(covered(3, True)),
        "repeat_chars": [chars(covered(n, False)) for n in repetition.RUN_LIMITS],
    }


def test_repetition_counts_match_brute_force():
    texts = ODD_TEXTS + random_texts(60, 1)
    found = repetition.repetition([t.encode() for t in texts])
    for i, text in enumerate(texts):
        assert {k: v[i].tolist() for k, v in found.items()} == brute_repetition(text), repr(text)


def test_quality_verdicts(spark):
    fresh = " ".join(f"word{i}" for i in range(200))
    passage = " ".join(f"again{i}" for i in range(60))
    rows = [(1, fresh, "x"), (2, "too short", "x"), (3, "the same few words " * 40, "x"), (4, f"{fresh} {passage} {passage}", "x"), (5, None, None), (5, fresh, None), (None, fresh, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    found = repetition.quality_verdicts(repetition.repetition_counts(docs)).select("id", "base_failed", "kept").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(1, False, True), (2, True, False), (3, True, False), (4, False, False), (5, True, False), (5, False, True), (None, False, True)], key=str
    )
    assert repetition.repetition_counts(docs.limit(0)).count() == 0


def brute_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(6, 4 * q):
                found.setdefault((start, i + q), q)
            i += 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def test_periodic_runs_match_brute_force():
    rng = random.Random(5)
    texts = ODD_TEXTS + random_texts(60, 2)
    for _ in range(60):  # long periods, which the marks have to find
        unit = [str(rng.randrange(rng.choice([2, 500]))) for _ in range(rng.randrange(7, 150))]
        around = [str(rng.randrange(3)) for _ in range(20)]
        texts.append(" ".join(around + (unit * 6)[: rng.randrange(3 * len(unit), 6 * len(unit))] + around))
    fibonacci = ["a", "a b"]
    while len(fibonacci[-1]) < 2000:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    texts.append(fibonacci[-1])
    for text, runs in zip(texts, periodic_runs.periodic_runs(BatchWords.of([t.encode() for t in texts]))):
        assert runs == brute_runs(WORD.findall(text)), repr(text)


def test_runs_are_cut_to_their_first_period(spark):
    rows = [(1, "so  it goes " + "round and " * 5 + "stops", 0), (2, None, 0), (2, "a\n" * 9, 0), (3, "nothing repeats here", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = {(r["id"], r["collapsed"]): r for r in periodic_runs.find_periodic_runs(docs).collect()}
    assert set(found) == {(1, "so it goes round and stops"), (2, ""), (2, "a"), (3, "nothing repeats here")}
    assert [tuple(r) for r in found[1, "so it goes round and stops"]["runs"]] == [(3, 10, 2)]
    assert tuple(found[2, "a"]["strongest"]) == (0, 9, 1) and found[2, ""]["strongest"] is None
    assert periodic_runs.strongest([(5, 20, 5), (9, 8, 2), (1, 12, 3)]) == (1, 12, 3)


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, n int")


def test_whitened_vectors_match_a_dense_solution(spark):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(700, 5)) @ rng.normal(size=(5, 5)) + 3
    odd = [(-1, None), (-2, []), (-3, [1.0] * 4 + [float("nan")]), (-4, [float("inf")] * 5), (-5, [None] * 5), (-6, [1.0, 2.0])]
    found = whitening.whiten(vectors(spark, odd + list(enumerate(data.tolist()))).repartition(7), components=3).orderBy("id").collect()
    x = np.floor(1024 * data).astype(int) + 100_000
    n, total = len(x), x.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - total / n) @ directions[:, :-4:-1] / np.sqrt(variances[:-4:-1])
    got = np.array([r["whitened"] for r in found])
    assert [r["id"] for r in found] == list(range(n))
    assert np.allclose(got * np.sign(got[0] * expected[0]), expected, atol=1e-8)
    assert [r["deviation"] for r in found] == ((n * x - total) ** 2).sum(axis=1).tolist()
    assert np.allclose(found[0]["explained"], variances[:-4:-1] / variances.sum()) and found[0]["identity_error"] < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_vectors_without_variance_have_no_components(spark, rows):
    found = whitening.whiten(vectors(spark, rows)).collect()
    assert sorted((r["id"], r["whitened"], r["deviation"]) for r in found) == [(i, [], 0) for i, v in rows if v]


def test_flat_directions_and_huge_entries(spark):
    rows = [(i, [float(i % 7), 5.0, float(i % 7)]) for i in range(50)]
    found = whitening.whiten(vectors(spark, rows)).collect()
    assert {len(r["whitened"]) for r in found} == {1} and found[0]["identity_error"] < 1e-6
    assert whitening.whiten(vectors(spark, [*rows, (99, [1e300, -1e300, 0.0])])).where(F.col("deviation").isNull()).count() > 0
