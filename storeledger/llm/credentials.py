"""Secrets in texts: fixed token shapes, and values in a credential's place that are hard to guess."""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.llm.tokens import default_tokenizer

KINDS = ("assign", "access", "hex", "credential")
SPANS = "array<struct<kind:string,start:int,end:int,log10_guesses:double>>"

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# Where people write credentials that the first pattern leaves out. Names may end longer ones, as in DB_PWD.
CONTEXT = re.compile(
    r"""(?:(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|(?:api|private|access|secret)[_ -]?key|credentials?)"""
    r"""["']?(?:\x20*[:=]|\x20+is\b)|\bbearer\b)\x20*"""
    r"""(?:"(?P<double>[^\s"]{6,})"|'(?P<single>[^\s']{6,})'|["']?(?P<bare>[^\s"'<>,;]{6,}))""",
    re.IGNORECASE | re.ASCII)
ASSIGNED = re.compile(r"[:=]\x20*$")
# Guess costs are worked out on so many characters at a time.
JUDGED_CHARACTERS = 128
VOCABULARY = "word_bpe_49k.json"
HINTS = ("pass", "pwd", "secret", "token", "key", "credential", "bearer")

# Passwords and their parts from the most to the least usual one.
COMMON_WORDS = (
    "password", "admin", "welcome", "login", "master", "dragon", "monkey", "letmein", "football",
    "baseball", "shadow", "sunshine", "princess", "iloveyou", "trustno", "superman", "batman",
    "secret", "test", "guest", "root", "user", "changeme", "default", "example", "hello", "summer",
    "winter", "spring", "autumn", "monday", "friday", "january", "october", "london", "paris",
    "love", "angel", "flower", "cookie", "cheese", "coffee", "orange", "purple", "silver", "golden",
    "hunter", "killer", "ranger", "soccer", "hockey", "tiger", "eagle", "falcon", "pepper", "ginger",
    "money", "freedom", "whatever", "computer", "internet", "server", "system", "office", "company",
    "required", "missing", "invalid", "expired", "correct", "horse", "battery", "staple", "none",
    "null", "true", "false", "string", "value", "your", "here", "token", "key", "pass", "word",
)
# Rank of words that no list holds but whose letters follow each other as in words.
RARE_WORD = 100_000
LONGEST_WORD = 15
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
NEXT_KEY = {pair for row in KEY_ROWS for line in (row, row[::-1]) for pair in pairwise(line)}
DIGIT_LETTERS = str.maketrans("013457@$", "oieastas")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
LETTERS = re.compile(r"[^\W\d_]{3,}")


@dataclass(frozen=True)
class WordList:
    """Ranks of words, and log10 of the guesses for a letter (a-z) behind another one in words."""

    ranks: dict[str, int]
    letters: dict[tuple[str, str], float]

    def looks_like_word(self, run: str) -> bool:
        """Whether letter pairs make a run of lower-case letters cheaper to guess than chance does.

        Letters beyond a-z always pass, since random keys have none.
        """
        if not run.isascii():
            return True
        return sum(self.letters[pair] for pair in pairwise(run)) < math.log10(26) * (len(run) - 1)


@cache
def read_words(vocabulary: str) -> WordList:
    """Common passwords, then the whole words of a tokenizer's ``vocabulary`` file, which lists usual ones first."""
    with open(vocabulary, encoding="utf-8") as file:
        ids = json.load(file)["model"]["vocab"]
    words = [piece.removesuffix("</w>") for piece in sorted(ids, key=ids.get) if piece.endswith("</w>")]
    words = [word for word in words if 3 <= len(word) <= LONGEST_WORD and word.isascii() and word.isalpha()]
    ranks = {word: rank for rank, word in reversed(list(enumerate((*COMMON_WORDS, *words), 1)))}
    pairs = Counter(pair for word in words for pair in pairwise(word))
    firsts = Counter(first for word in words for first in word[:-1])
    return WordList(ranks, {(a, b): -math.log10((pairs[a, b] + 0.5) / (firsts[a] + 13))
                            for a in ascii_lowercase for b in ascii_lowercase})


def log10_guesses(value: str, words: WordList | None = None) -> float:
    """Least log10 of the guesses needed to find ``value``, over all ways to cut it into parts.

    A part is a word (by its rank, also when written with digits for letters),
    a rare word that no list has, a date, one repeated character, a walk over
    neighbouring keys, or single characters tried one by one.
    """
    words = words or read_words(default_tokenizer(VOCABULARY))
    lower = value.lower() if len(value.lower()) == len(value) else value
    plain = lower.translate(DIGIT_LETTERS)
    parts: list[list[tuple[int, float]]] = [[] for _ in range(len(value) + 1)]

    def add(start: int, end: int, guesses: float) -> None:
        parts[end].append((start, math.log10(max(guesses, 2))))

    for start in range(len(value)):
        for end in range(start + 3, min(len(value), start + LONGEST_WORD) + 1):
            if rank := words.ranks.get(plain[start:end]):
                changed = 2 ** sum(a != b for a, b in zip(value[start:end], plain[start:end]))
                add(start, end, rank * changed)
        if found := DATE.match(value, start):
            add(start, found.end(), 365 * 120)
        run = start + 1
        while run < len(value) and lower[run] == lower[start]:
            run += 1
        if run - start >= 3:
            add(start, run, 40 * (run - start))
        run = start + 1
        while run < len(value) and (lower[run - 1], lower[run]) in NEXT_KEY:
            run += 1
        if run - start >= 3:
            add(start, run, 100 * (run - start))
    for found in LETTERS.finditer(lower):
        run, written = found[0], value[found.start():found.end()]
        if len(run) <= LONGEST_WORD and (written.istitle() or written.islower()) and words.looks_like_word(run):
            add(found.start(), found.end(), RARE_WORD)
    best = [0.0] * (len(value) + 1)
    for end in range(1, len(value) + 1):
        alphabet = 10 if value[end - 1].isdigit() else 26 if value[end - 1].isalpha() else 33
        best[end] = min([best[end - 1] + math.log10(alphabet)]
                        + [best[start] + cost for start, cost in parts[end]])
    return best[-1]


def hardest_part(value: str, enough: float, words: WordList) -> float:
    """Guess cost of the costliest stretch of ``value``, or of the first one that costs ``enough``.

    Stretches have up to ``JUDGED_CHARACTERS`` characters, so that long values take linear time.
    """
    most = 0.0
    for start in range(0, len(value), JUDGED_CHARACTERS):
        most = max(most, log10_guesses(value[start:start + JUDGED_CHARACTERS], words))
        if most >= enough:
            break
    return most


def secret_spans(text: str, min_log10_guesses: float, words: WordList) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, log10 guesses) in code points, by start and then kind."""
    def cost_of(value: str) -> float:
        return hardest_part(value, min_log10_guesses, words)

    found = []
    lower = text.lower()
    if any(hint in lower for hint in HINTS):
        taken = []
        for m in ASSIGN.finditer(text):
            if len(m[2]) >= 8:
                found.append(("assign", m.start(), m.end(), cost_of(m[2])))
                taken.append(m.span())
        for m in CONTEXT.finditer(text):
            start, end = m.span(m.lastgroup)
            if any(low <= start and end <= high for low, high in taken):
                continue
            cost = cost_of(text[start:end])
            # What a fixed shape has found is a secret at any cost, and so is the rest of its value.
            # So is a value of that length in quotes, where marks keep the fixed shape from finding it.
            if (cost >= min_log10_guesses or any(start < high and low < end for low, high in taken)
                    or m.lastgroup != "bare" and end - start >= 8 and ASSIGNED.search(text, m.start(), start - 1)):
                found.append(("credential", m.start(), end, cost))
    if "AKIA" in text:
        found += [("access", *m.span(), cost_of(m[0])) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), cost_of(m[0])) for m in HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def find_secrets(text: Column, min_log10_guesses: float = 9.0, vocabulary: str | None = None) -> Column:
    """Secrets of a text as an array of (kind, start, end, log10_guesses).

    ``assign``, ``access`` and ``hex`` are the fixed shapes, whatever their
    guess cost. ``credential`` spans are added where a text names a credential
    and the value behind it needs at least 10**``min_log10_guesses`` guesses,
    so that "the password is required" is left alone. They are also added for
    assigned values of 8 characters or more in quotes, and where a fixed shape
    covers only a part of a value. Spans cover values of any length. Positions
    count code points and ends are exclusive. A null or empty text has an empty
    array. ``vocabulary`` is the file that ``read_words`` takes its words from.
    """
    path = vocabulary or default_tokenizer(VOCABULARY)

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                          ("log10_guesses", pa.float64())])
        rows = [[dict(zip(("kind", "start", "end", "log10_guesses"), span))
                 for span in secret_spans(text.as_py() or "", min_log10_guesses, read_words(path))] for text in texts]
        return pa.array(rows, pa.list_(kind))

    return spans(text)


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]",
                   min_log10_guesses: float = 9.0, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask`` and ``n_chars`` counted anew.

    No row is dropped. Overlapping secrets share one mask; texts without
    secrets, null texts and their ``n_chars`` stay as they are.
    """
    path = vocabulary or default_tokenizer(VOCABULARY)

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            text = value.as_py()
            kept, end = [], 0
            for _, start, stop, _ in secret_spans(text or "", min_log10_guesses, read_words(path)):
                if start >= end:
                    kept += [text[end:start], mask]
                end = max(end, stop)
            out.append("".join(kept) + text[end:] if kept else text)
        return pa.array(out, pa.string())

    clean = docs.withColumn("_clean", redacted("text"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(
            F.col("_clean") == F.col("text"), F.col("n_chars")).otherwise(
            F.coalesce(F.length("_clean").cast("long"), F.col("n_chars"))))
    return clean.withColumn("text", F.col("_clean")).select(docs.columns)
