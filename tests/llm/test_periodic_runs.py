"""Periodic runs against a search that tries every start and period."""

import random

from tidemark.llm.periodic_runs import periodic_runs


def brute_force(words):
    """Every run: a stretch that no neighbour extends, with its smallest period."""
    runs, n = set(), len(words)
    for q in range(1, n // 4 + 1):
        i = q
        while i < n:
            if words[i] != words[i - q]:
                i += 1
                continue
            start = i - q
            while i < n and words[i] == words[i - q]:
                i += 1
            stretch = words[start:i]
            smaller = any(all(a == b for a, b in zip(stretch, stretch[r:])) for r in range(1, q))
            if len(stretch) >= max(6, 4 * q) and not smaller:
                runs.add((start, len(stretch), q))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


def search(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(2)
    return {r["id"]: r["r"] for r in rows.select("id", periodic_runs("text").alias("r")).collect()}


def test_runs_equal_brute_force_on_repetitive_texts(spark):
    dice = random.Random(5)
    texts = []
    for _ in range(400):
        words = dice.choices("abc"[: dice.randint(1, 3)], k=dice.randint(0, 60))
        period = dice.choices("abcd", k=dice.randint(1, 9))
        words += period * dice.randint(1, 7) + period[: dice.randint(0, 3)] + dice.choices("ab", k=dice.randint(0, 9))
        texts.append(" ".join(words))
    found = search(spark, texts)
    for i, text in enumerate(texts):
        expected = brute_force(text.split())
        assert [tuple(r) for r in found[i]["runs"]] == expected, text
        assert found[i]["collapsed"] == collapse(text.split(), expected)


def test_odd_texts(spark):
    texts = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "x\u00a0y " * 6, "a a a", "a a a"]
    found = search(spark, texts)
    assert [found[i]["n_words"] for i in range(len(texts))] == [0, 0, 0, 1, 5, 6, 8, 6, 3, 3]
    # Neighbouring texts don't join, and only ASCII white space parts words.
    assert [[tuple(r) for r in found[i]["runs"]] for i in range(len(texts))] == [
        [], [], [], [], [], [(0, 6, 1)], [(0, 8, 2)], [(0, 6, 1)], [], [],
    ]
    assert found[0]["collapsed"] == found[2]["collapsed"] == ""
    assert spark.createDataFrame([], "text string").select(periodic_runs("text")).count() == 0


def test_very_long_texts(spark):
    one_word, pattern = "w " * 300_000, "a a a b " * 100_000
    found = search(spark, [one_word, pattern])
    assert [tuple(r) for r in found[0]["runs"]] == [(0, 300_000, 1)] and found[0]["collapsed"] == "w"
    assert [tuple(r) for r in found[1]["runs"]] == [(0, 400_000, 4)] and found[1]["collapsed"] == "a a a b"
