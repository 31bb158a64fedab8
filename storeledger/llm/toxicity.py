"""Toxicity scores from a weighted lexicon that is learned from labelled texts.

Texts are folded first, so that lookalike letters and digits standing in for
letters do not hide a word. One Aho-Corasick pass over a folded text finds all
lexicon words and exception phrases.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.llm.groups import stored

# Cyrillic and Greek letters that look like Latin ones, then the Latin letters.
LOOKALIKES = ("аеорсухіјѕԁһкмтвнАЕОРСУХІЈЅКМТВНαεορυικντ",
              "aeopcyxijsdhkmtbnaeopcyxijskmtbnaeopuikvt")
# Digits and signs written for letters. Both l and i may be written as 1, so
# the three share one form.
FOLD = str.maketrans(LOOKALIKES[0] + "0134578@l", LOOKALIKES[1] + "oieastbai")
# Phrases in which a word of the lexicon insults nobody.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish", "circus clown", "pond scum",
              "soap scum", "sore loser policy", "loser bracket", "worthless stock")

NOT_LETTERS = re.compile(r"[\W\d_]+")


def fold(text: str) -> str:
    """Lower case with lookalikes, digits for letters and fullwidth letters made plain."""
    if not text.isascii():
        text = "".join(chr(ord(c) - 0xFEE0) if "！" <= c <= "～" else c for c in text) \
            if any("！" <= c <= "～" for c in text) else text
    return text.lower().translate(FOLD)


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon weights, exception phrases, and the logistic curve over both features."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    curve: tuple[float, float, float] = (-4.0, 6.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton:
        words = ahocorasick.Automaton()
        for phrase in self.exceptions:
            words.add_word(fold(phrase), (len(phrase), 0.0))
        for word, weight in self.weights.items():
            words.add_word(word, (len(word), weight))
        if len(words):
            words.make_automaton()
        return words


def features(text: str, words: ahocorasick.Automaton) -> tuple[float, float]:
    """Saturating total weight of the lexicon words in a text, and weight per 100 characters."""
    if not text or not len(words):
        return 0.0, 0.0
    folded = fold(text)
    hits = []
    for last, (length, weight) in words.iter(folded):
        start, end = last - length + 1, last + 1
        if (start == 0 or not folded[start - 1].isalpha()) and (
                end == len(folded) or not folded[end].isalpha()):
            hits.append((start, end, weight))
    excused = {place for start, end, weight in hits if not weight for place in range(start, end)}
    total = sum(weight for start, _, weight in hits if start not in excused)
    return total / (1 + total), math.log1p(100 * total / len(text))


def score_toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; null and empty texts have the score of a text without hits."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        words = model.automaton()
        found = np.array([features(t.as_py() or "", words) for t in texts]).reshape(-1, 2)
        return pa.array(1 / (1 + np.exp(-(model.curve[0] + found @ np.array(model.curve[1:])))))

    return score(text)


def _words_in_place(text: Column) -> Column:
    """Each distinct folded word of a text with the words beside it, as "before word after"."""
    @F.arrow_udf("array<string>")
    def places(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            words = ["-", *NOT_LETTERS.sub(" ", fold(text.as_py() or "")).split(), "-"]
            out.append({" ".join(place) for place in zip(words, words[1:], words[2:])
                        if 3 <= len(place[1]) <= 30})
        return pa.array(map(list, out), pa.list_(pa.string()))
    return places(text)


def _both_features(text: Column, model: ToxicityModel) -> Column:
    @F.arrow_udf("array<double>")
    def both(texts: pa.Array) -> pa.Array:
        words = model.automaton()
        return pa.array([features(text.as_py() or "", words) for text in texts], pa.list_(pa.float64()))
    return both(text)


def _sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Texts of about ``max_rows`` labelled documents, stored.

    The rows are chosen among the labels, so that few enough are left to send
    to all tasks, and the texts are never shuffled.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().groupBy(
        "doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_rows / max(labels.count(), 1))
    chosen = labels.where(F.shiftrightunsigned(F.xxhash64("doc_id"), 11) < F.lit(int(share * (1 << 53))))
    return stored(docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").select(
        F.xxhash64("text").alias("row"), "text", "toxic"), "labelled_sample")


def _harmless_phrases(places: DataFrame, lexicon: list[str], min_places: int = 4) -> list[str]:
    """Lexicon words with the word before or after, where only clean texts have them, in ``min_places`` or more."""
    if not lexicon:
        return []
    before, word, after = (F.split_part("place", F.lit(" "), F.lit(i)) for i in (1, 2, 3))
    phrases = places.where(word.isin(lexicon)).select("toxic", F.explode(F.array_compact(F.array(
        F.when(before != "-", F.concat_ws(" ", before, word)),
        F.when(after != "-", F.concat_ws(" ", word, after))))).alias("phrase"))
    clean = phrases.groupBy("phrase").agg(F.max("toxic").alias("toxic"), F.count("*").alias("places"))
    return sorted(row.phrase for row in clean.where((F.col("toxic") == 0) & (F.col("places") >= min_places)).collect())


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, min_precision: float = 0.8,
                 min_share: float = 0.005, exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """Learn a model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0/1).

    The fit uses about ``max_rows`` labelled documents, chosen by a hash of
    doc_id and so the same in every run. A word enters the lexicon if at least
    ``min_precision`` of the texts with it are toxic, and if those are at least
    four and ``min_share`` of the toxic texts; it must also be commoner in toxic
    texts than in others and have 3 to 30 letters. Phrases in which only clean
    texts use such a word join ``exceptions``. A word between the same two
    neighbours counts once, so that many copies of one text weigh no more than
    the text itself. Null labels and texts are left out, a document labelled
    both ways counts as toxic, and without toxic rows the lexicon is empty.
    """
    sample = _sample(docs, labels, max_rows)
    places = sample.select("row", "toxic", F.explode(_words_in_place(F.col("text"))).alias("place"))
    once = places.groupBy("place").agg(F.min("row").alias("row"), F.max("toxic").alias("toxic"))
    by_text = once.groupBy(F.split_part("place", F.lit(" "), F.lit(2)).alias("word"), "row").agg(
        F.max("toxic").alias("most"), F.min("toxic").alias("least"))
    counts = by_text.groupBy("word").agg(F.count_if(F.col("most") == 1).alias("bad"),
                                         F.count_if(F.col("least") == 0).alias("good"))
    size = sample.agg(F.count("*").alias("texts"), F.count_if(F.col("toxic") == 1).alias("toxic")).first()
    chosen = counts.where((F.col("bad") >= max(4, min_share * size.toxic))
                          & (F.col("bad") >= min_precision * (F.col("bad") + F.col("good")))).collect()
    prior = math.log((size.toxic + 0.5) / (size.texts - size.toxic + 0.5))
    weights = {row.word: math.log((row.bad + 0.5) / (row.good + 0.5)) - prior for row in chosen}
    # Where most texts are toxic, a word can be rarer in them than in the others.
    weights = {word: weight for word, weight in weights.items() if weight > 0}
    model = ToxicityModel(weights, (*exceptions, *_harmless_phrases(once, list(weights))))
    found = sample.select("toxic", _both_features(F.col("text"), model).alias("features")).toPandas()
    if not len(found):
        return model
    return ToxicityModel(weights, model.exceptions, _fit_curve(
        np.stack(found.features.to_numpy()), found.toxic.to_numpy(float)))


def _fit_curve(found: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression on the two features, by Newton steps with a small ridge."""
    x = np.column_stack((np.ones(len(found)), found))
    beta = np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * beta
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    return tuple(float(b) for b in beta)
