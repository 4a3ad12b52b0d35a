"""Classifiers by held-out accuracy, and token counts against a tokenizer library. All texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from clickpath.llm.quality import fit_quality_model, quality_score
from clickpath.llm.samples import fold, labelled_sample
from clickpath.llm.token_count import SPACE, UnigramVocabulary, token_count
from clickpath.llm.toxicity import fit_factors, fit_toxicity_model, term_slots, toxicity_score

WORDS = [a + b for a in ("ba", "ke", "mi", "lo", "tu", "ra", "se") for b in ("nd", "rt", "ll", "st", "m", "n", "ck")]


def accuracy(docs, labels, score, label_col):
    """Share of right predictions among the documents outside the training fold."""
    scored = docs.select("doc_id", score.alias("score")).join(labels, "doc_id").filter(fold("doc_id", 3) == 1)
    return scored.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col(label_col)).cast("double"))).first()[0]


def test_quality_model_tells_prose_from_debris(spark):
    pick = random.Random(1)
    rows = []
    for i in range(900):
        words = pick.choices(WORDS, k=pick.randrange(20, 90))
        if i % 2:
            words = [w.upper() + pick.choice(["!!!", "$$", " | ", ""]) if pick.random() < 0.2 else w for w in words]
        rows.append((i, " ".join(words), 1 - i % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "quality")
    model = fit_quality_model(docs, labels.filter(fold("doc_id", 3) != 1))
    assert accuracy(docs, labels, quality_score("text", model), "quality") > 0.95


def test_toxicity_model_learns_a_pair_of_terms(spark):
    """Each of the two terms alone is harmless, and only both together are toxic."""
    pick = random.Random(2)
    rows = []
    for i in range(2400):
        words = pick.choices(WORDS, k=30)
        first, second = pick.random() < 0.5, pick.random() < 0.5
        words += ["insultword"] * first + ["groupword"] * second
        pick.shuffle(words)
        rows.append((i, " ".join(words), int(first and second)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "toxic")
    model = fit_toxicity_model(docs, labels.filter(fold("doc_id", 3) != 1))
    assert accuracy(docs, labels, toxicity_score("text", model), "toxic") > 0.97


def test_toxicity_model_learns_a_pair_of_neutral_terms():
    """Each term is in half of the toxic and half of the clean texts; only the pair tells them apart."""
    pick = random.Random(4)
    rows, labels = [], []
    for _ in range(4000):
        words = [f"v{int(5000 * pick.random() ** 2)}" for _ in range(60)]
        first, second = pick.random() < 0.5, pick.random() < 0.5
        rows.append(term_slots(" ".join(words + ["insultword"] * first + ["groupword"] * second)))
        labels.append(int(first == second))
    model = fit_factors(rows[:3000], np.array(labels[:3000]))
    right = [(model.margin(r) > 0) == bool(label) for r, label in zip(rows[3000:], labels[3000:])]
    assert sum(right) > 0.95 * len(right)


@pytest.mark.parametrize(("fit", "score", "label"), [(fit_quality_model, quality_score, "quality"), (fit_toxicity_model, toxicity_score, "toxic")])
def test_models_without_labels_and_odd_texts(spark, fit, score, label):
    docs = spark.createDataFrame([(1, None, 7), (1, None, 7), (2, "", 7), (None, "a b", 7), (3, "x " * 200_000, 7)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0), (3, 5)], f"doc_id long, {label} int")
    for known in (labels, labels.limit(0)):
        assert [r[0] for r in docs.select(score("text", fit(docs, known))).collect()] == [0.5] * 5
    both = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], f"doc_id long, {label} int")
    scores = [r[0] for r in docs.select(score("text", fit(docs, both))).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] == scores[2]


def test_sample_is_bounded_and_balanced(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("y"))
    rows = labelled_sample(docs, labels, "y", 60).collect()
    assert sorted(r.label for r in rows) == [0] * 30 + [1] * 30
    assert all((int(r.text) % 5 == 0) == r.label for r in rows)


def plain_count(vocabulary, fallback):
    """Count with the tokenizer library's own unigram model over the same pieces."""
    pieces = [("<unk>", 0.0), *vocabulary.pieces.items()]
    if fallback:
        lowest = min(vocabulary.pieces.values())
        pieces += [(f"<0x{b:02X}>", lowest) for b in range(256)]
    model = Tokenizer(Unigram(pieces, unk_id=0, byte_fallback=fallback))
    return lambda text: len(model.encode(SPACE + text.replace(" ", SPACE)).ids) if text else 0


@pytest.mark.parametrize("fallback", [True, False])
@pytest.mark.parametrize("across", [True, False])
def test_token_counts_equal_the_tokenizer(spark, fallback, across):
    """Whole-number scores make ties frequent; ``across`` adds pieces that run over word ends."""
    pick = random.Random(3)
    pieces = {p: -float(pick.randrange(1, 6)) * len(p) ** 0.5 // 1 for p in [SPACE, "a", "b", "é", "\n", SPACE + "a", "ab", "ba", "aab", "bab", SPACE + "ab", SPACE * 2, "abab"]}
    if across:
        pieces |= {"a" + SPACE: -2.0, "b" + SPACE + "a": -3.0}
    vocabulary = UnigramVocabulary(pieces, fallback)
    expected = plain_count(vocabulary, fallback)
    texts = ["".join(pick.choices(["a", "b", " ", "é", "z", "漢", "\n"], [8, 8, 4, 1, 1, 1, 1], k=pick.randrange(40))) for _ in range(3000)]
    texts += ["", "ab " * 50_000]
    rows = spark.createDataFrame([*((t,) for t in texts), (None,)], "text string").select(token_count("text", vocabulary)).collect()
    assert [r[0] for r in rows] == [*map(expected, texts), 0]
