"""Periodic runs against a search over all periods, on small made-up texts."""

import hashlib
import random

from bazaar.llm import runs


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def without_repeats(words, found):
    dropped = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def repetitive_texts(count):
    rng = random.Random(4)
    texts = [None, "", " \n\t ", "a a a a a", "a A a A a A a A", "é " * 6, "x y " * 8, "b " * 3000]
    while len(texts) < count:
        words = []
        for _ in range(rng.choice([1, 3, 20])):
            words += rng.choices("abcde"[:rng.choice([1, 2, 3, 5])], k=rng.choice([1, 2, 5, 9])) * rng.choice([1, 2, 4, 9])
        texts.append(rng.choice([" ", "\r\n"]).join(words * rng.choice([1, 1, 2])))
    return texts


def test_runs_equal_search_over_all_periods(spark):
    texts = repetitive_texts(250)
    # Repeated and null ids are rows of their own; a column named like a result is left out.
    rows = [(None if i % 50 == 0 else i // 2, text, "x") for i, text in enumerate(texts)]
    found = runs.periodic_runs(spark.createDataFrame(rows, "doc_id bigint, text string, runs string")).collect()
    expected = []
    for doc_id, text, _ in rows:
        words = [word.decode() for word in (text or "").encode().split()]
        expected.append((doc_id, len(words), all_runs(words), without_repeats(words, all_runs(words))))
    assert sorted(map(repr, expected)) == sorted(repr(
        (r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed)) for r in found)


def test_digests_of_runs(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 5 + "c c c c c c c"), (2, "no run"), (3, None)],
                                 "doc_id bigint, text string")
    found = {r.doc_id: tuple(r)[1:] for r in runs.run_digests(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {1: (2, 1, 10, 2, 5000, sha("1,10,2\n11,7,1\n"), sha("x a b c")),
                     2: (0, None, None, None, None, sha(""), sha("no run")),
                     3: (0, None, None, None, None, sha(""), sha(""))}
    assert runs.run_digests(docs.limit(0)).collect() == []
