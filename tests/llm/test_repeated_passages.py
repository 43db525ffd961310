"""Repeated passages, compared with a plain search over all windows."""

import random

import pytest

from tunelens.llm.repeated_passages import repeated_passages, without_repeats


def _expected(texts, width):
    seen, out = set(), []
    for text in texts:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - width + 1):
            window = tuple(words[at:at + width])
            if window in seen:
                gone[at:at + width] = [True] * width
            seen.add(window)
        out.append((b" ".join(w for w, x in zip(words, gone) if not x).decode(), len(words), sum(gone)))
    return out


def _texts(rng):
    """Made-up texts with shared passages, copies, repetitive parts and odd white space."""
    def words(n, vocabulary=3000):
        return [rng.choice(["é", "w", "W", "ß"]) + str(rng.randrange(vocabulary)) for _ in range(n)]
    common, line = words(45), words(7)
    texts = [" ".join(words(rng.randrange(60)) + common[rng.randrange(20):rng.randrange(20, 45)] + words(rng.randrange(60))) for _ in range(150)]
    texts += [" ".join(words(9) + line + words(9)) for _ in range(60)]
    texts += [" ".join(words(80, 2)) for _ in range(30)]
    texts += ["one " * 90, "one two " * 50, "  a\x1fb\n" * 30, None, "", " \n\t", "one " * 19, texts[0], texts[1].replace(" ", "\n"), texts[0].lower()]
    texts += [" ".join(common)] * 40 + [" ".join(words(5000) + common + words(5000))]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width, crowded", [(20, 1000), (20, 3), (3, 1000), (6, 2), (1, 10)])
def test_equals_search_over_all_windows(spark, width, crowded):
    texts = _texts(random.Random(width))
    docs = spark.createDataFrame(list(enumerate(texts)), "row_key long, text string").selectExpr("*", "row_key doc_id").repartition(5)
    hidden = [set() for _ in texts]
    for row, start, stop in repeated_passages(docs, width, crowded, stretches_per_task=500).collect():
        hidden[row] |= set(range(start, stop))
    assert [len(x) for x in hidden] == [x[2] for x in _expected(texts, width)]


def test_words_that_stay(spark):
    texts = _texts(random.Random(8))
    docs = spark.createDataFrame([(n, x, "extra", 1) for n, x in enumerate(texts)], "doc_id long, text string, row_key string, parts int")
    got = {x.doc_id: (x.text, x.n_words, x.n_removed) for x in without_repeats(docs).collect()}
    assert [got[n] for n in range(len(texts))] == _expected(texts, 20)


def test_repeated_and_missing_ids(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(7, text), (7, text), (None, text), (1, "a b")], "doc_id long, text string")
    got = sorted((x.doc_id or -1, x.n_words, x.n_removed) for x in without_repeats(docs).collect())
    assert got == [(-1, 30, 30), (1, 2, 0), (7, 30, 0), (7, 30, 30)]
    assert without_repeats(docs.limit(0)).count() == 0
