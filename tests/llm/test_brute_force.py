"""Corpus operators against plain slow versions. All texts and credentials are made up for the tests."""

import math
import re
from functools import cache

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from storeledger.llm import credentials, fingerprints, toxicity
from storeledger.llm.tokens import default_tokenizer


@pytest.fixture(scope="module")
def words():
    return credentials.read_words(default_tokenizer(credentials.VOCABULARY))


def test_least_guess_cost_equals_all_ways_to_cut(words):
    def part(value):
        """Fewest guesses for a value taken as one part."""
        plain = value.translate(credentials.DIGIT_LETTERS)
        costs = [math.inf]
        if len(value) == 1:
            return 10 if value.isdigit() else 26 if value.isalpha() else 33
        if len(value) >= 3 and plain in words.ranks:
            costs.append(max(2, words.ranks[plain] * 2 ** sum(a != b for a, b in zip(value, plain))))
        if credentials.DATE.fullmatch(value):
            costs.append(365 * 120)
        if len(value) >= 3 and len(set(value)) == 1:
            costs.append(40 * len(value))
        if len(value) >= 3 and any(value in line or value[::-1] in line for line in credentials.KEY_ROWS):
            costs.append(100 * len(value))
        return min(costs)

    def least(value):
        @cache
        def rest(start):
            return min((math.log10(part(value[start:end])) + rest(end)
                        for end in range(start + 1, len(value) + 1)), default=0.0)
        return rest(0)

    # Digits and marks between letters keep runs too short for rare words.
    for value in ("p4ss2024-11-30", "aaaa!qwer", "98765x!1999", "m0nkey!!!!7", "k9#v2m!z", "dr4g0n_asdf_11"):
        assert credentials.log10_guesses(value, words) == pytest.approx(least(value))


def test_random_letters_are_secrets_and_words_are_not(spark):
    letters = "".join(np.random.default_rng(1).choice(list("abcdefghijklmnopqrstuvwxyz"), 40))
    lines = [f"pwd: {letters}", f"Authorization: Bearer {letters}", f"passphrase: {'z' * 200}{letters}",
             f"passphrase: {'z' * 500}", "the password is forgotten", "the passphrase: determination"]
    df = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = df.orderBy("doc_id").select(F.size(credentials.find_secrets(F.col("text")))).collect()
    assert [row[0] for row in found] == [1, 1, 1, 0, 0, 0]
    assert credentials.redact_secrets(df.limit(0)).count() == 0


def test_fixed_shapes_equal_a_plain_search(words):
    rng = np.random.default_rng(5)
    pieces = ["token", "=", '"', "AKIA", "API_KEY", ": ", "0123456789abcdef", "ABCDEFGH1234", "x", " ", "secret", "é😀", "/+"]
    for _ in range(300):
        text = "".join(rng.choice(pieces, 25))
        wanted = [("assign", *m.span()) for m in re.finditer(
            r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|secret|token|(?:api|API)_?(?:key|KEY))["']?\x20*[:=]\x20*["']?"""
            r"""([A-Za-z0-9+/_.=-]+)""", text) if len(m[1]) >= 8]
        wanted += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        wanted += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        found = [span[:3] for span in credentials.secret_spans(text, 9.0, words) if span[0] != "credential"]
        assert sorted(found) == sorted(wanted)


def test_lexicon_words_equal_a_plain_search():
    # Made-up insults.
    model = toxicity.ToxicityModel({"zorg": 2.0, "bim": 1.0}, ("zorg can",))
    rng = np.random.default_rng(2)
    for _ in range(300):
        text = " ".join(rng.choice(["zorg", "ZORG!", "can", "bim", "bims", "2org", "b1m", "calm"], 12))
        plain = toxicity.fold(text)
        left = re.sub(r"(?<![a-z])zorg can(?![a-z])", "-", plain)
        total = sum(weight * len(re.findall(rf"(?<![a-z]){word}(?![a-z])", left)) for word, weight in model.weights.items())
        assert toxicity.features(text, model.automaton()) == pytest.approx(
            (total / (1 + total), math.log1p(100 * total / len(text))))


def test_mostly_toxic_labels_and_harmless_phrases(spark):
    # The made-up insult "zorgle" is harmless before "lamp".
    def text(i, middle):
        return " ".join(f"w{chr(97 + (i * k) % 23)}{chr(97 + i % 26)}{chr(97 + i // 26)}" for k in (3, 5, 7)) + middle
    rows = [(i, text(i, f" {'abcdefghij'[i % 10] * 4} zorgle {'klmnopqrst'[i // 10] * 4}"), 1) for i in range(90)]
    rows += [(100 + i, text(i, f" {'uvwxy'[i] * 4} zorgle lamp"), 0) for i in range(5)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled, labelled)
    assert all(weight > 0 for weight in model.weights.values())
    scores = labelled.limit(1).select(toxicity.score_toxicity(F.lit("zorgle"), model)).first()
    assert 0 <= scores[0] <= 1
    calm = [(200 + i, text(i + 100, " calm words"), 0) for i in range(200)]
    labelled = spark.createDataFrame(rows + calm, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled, labelled)
    assert toxicity.fold("zorgle") in model.weights and toxicity.fold("zorgle lamp") in model.exceptions
    assert toxicity.features("a zorgle lamp", model.automaton()) == (0.0, 0.0)


def test_selected_runs_equal_a_search_window_by_window(spark):
    def signed(value):
        return value - (1 << 64) if value >> 63 else value

    def selected(text):
        hashes = [xxhash.xxh64_intdigest(word.encode(), 42) for word in re.findall(r"[^\x20\x09-\x0D]+", text)]
        runs = []
        for i in range(max(1, len(hashes) - 4) if hashes else 0):
            value = 42
            for one in hashes[i:i + 5]:
                value = xxhash.xxh64_intdigest(one.to_bytes(8, "little"), value)
            runs.append((signed(value) >> fingerprints.PLACE_BITS, i))
        # The smallest hash of each window, the last one on ties.
        chosen = {min(runs[i:i + 12], key=lambda run: (run[0], -run[1])) for i in range(max(1, len(runs) - 11)) if runs}
        return sorted(chosen, key=lambda run: run[1])

    rng = np.random.default_rng(4)
    texts = ["", " ", "one", "one two three four five", "same " * 60]
    texts += [" ".join(rng.choice(["a", "bb", "ccc", "é"], n)) for n in (4, 6, 15, 16, 17, 40, 300)]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select(
        "i", "text", fingerprints.fingerprint(F.col("text")).alias("runs"))
    for row in df.select("text", fingerprints.hashes("runs").alias("h"), fingerprints.positions(F.col("runs")).alias("p")).collect():
        assert list(zip(row.h, row.p)) == selected(row.text)
