"""Text quality on texts made up for the tests."""

import random

import numpy as np

from rowtide.llm import quality, tables
from rowtide.session import materialize


def written(seed, good):
    rng = random.Random(seed)
    words = [rng.choice(["river", "stone", "lamp", "über", "quiet", "door", "glass"]) + rng.choice(["", "s", "ly", "ing"]) for _ in range(80)]
    if good:
        return ". ".join(" ".join(words[k : k + 9]).capitalize() for k in range(0, 80, 9))
    return rng.choice([" ".join(w.upper() + "!!" for w in words), " | ".join(words), "click " * 90, "$$ ".join(words)])


def test_held_out_texts_are_told_apart(spark):
    tables.ship_package(spark)
    rows = [(i, written(i, i % 10 < 7), i % 10 < 7, "x") for i in range(900)]
    texts = materialize(spark.createDataFrame(rows, "id long, text string, good boolean, score string"), "test-texts")
    learned = texts.where("id < 600")
    network = quality.train(learned.where("good and id % 2 = 0"), learned, "id", "text")
    judged = texts.where("id >= 600").select("good", quality.quality(texts["text"], network).alias("chance")).collect()
    assert sum((r.chance >= 0.5) == r.good for r in judged) >= 0.97 * len(judged)


def test_prior_is_close_and_not_above():
    for seed in range(8):
        rng = np.random.default_rng(seed)
        good = rng.beta(8, 2, 3000)
        mixed = np.concatenate([rng.beta(8, 2, 2100), rng.beta(2, 8, 900)])
        assert 0.55 < quality.estimated_prior(good, mixed) <= 0.72


def test_features_of_each_text_are_its_own():
    texts = [written(1, True), "", "é", written(2, False), "a b a b", written(3, True) * 900]
    raw = [t.encode() for t in texts]
    together = quality.style_features(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    for row, one in zip(together, raw):
        assert np.allclose(row, quality.style_features(np.frombuffer(one, np.uint8), np.array([0, len(one)]))[0])
    assert not together[1].any() and np.isclose(together[4, 64], 0.5)


def test_odd_texts_and_missing_examples(spark):
    tables.ship_package(spark)
    rows = [(1, None), (1, ""), (None, "word"), (3, "\n\t"), (4, "long" * 300_000), (4, "long")]
    texts = materialize(spark.createDataFrame(rows, "id long, text string"), "test-texts")
    network = quality.train(texts, texts, "id", "text")
    scores = [r[0] for r in texts.select(quality.quality(texts["text"], network)).collect()]
    assert len(scores) == 6 and all(0 <= s <= 1 for s in scores)
    assert quality.train(texts.where("id > 9"), texts, "id", "text") is None
    assert [r[0] for r in texts.limit(1).select(quality.quality(texts["text"], None)).collect()] == [0.5]
    assert texts.where("id > 9").select(quality.quality(texts["text"], network)).collect() == []
