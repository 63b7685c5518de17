"""Find secrets in text: known formats, and values that are hard to guess.

Values that stand where a credential is expected are scored by how many guesses
they would take. Dynamic programming finds the cheapest way to spell a value
from common words, dates, repeats, keyboard walks and single characters; only
values that stay expensive that way are reported, whatever characters they have.
The words come from a tokenizer's vocabulary, which lists common ones first.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from math import log10

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.batches import per_value
from ledgerflow.llm.packing import read_tokenizer

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# Names that announce a credential, and what may stand between name and value.
CONTEXT = re.compile(r"""((?i:pass(?:word|wd|phrase|code)|pwd|secret|token|api[_ -]?key|access[_ -]?key|private[_ -]?key|credential|bearer)s?)"""
                     r"""["']?\s{0,3}(?:[:=]{1,2}>?|\bis\b)?\s{0,3}["']?""", re.A)
VALUE_END = re.compile(r"""[\s"'<>,;]|\Z""", re.A)
DIGIT = re.compile(r"\d|\Z")
SHORTEST_VALUE = 8
CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "key", "credential", "bearer")

# Words that are common in passwords and placeholders, most common first.
COMMON_WORDS = (
    "password", "pass", "admin", "user", "test", "secret", "token", "example", "changeme", "welcome", "love",
    "dragon", "monkey", "master", "letmein", "login", "hello", "summer", "winter", "spring", "autumn", "football",
    "baseball", "princess", "sunshine", "shadow", "root", "guest", "default", "server", "database", "key", "api",
    "your", "my", "the", "here", "none", "null", "true", "false", "placeholder", "sample", "dummy", "demo", "prod",
    "dev", "local", "host", "name", "value", "string", "required", "insert", "replace", "super", "qwerty", "abc",
    "passphrase", "configure", "configured", "parameter", "variables", "expiration", "undefined", "redacted",
    "identifier", "authenticate", "decryption")
# Beginnings and endings that make long plain words from listed ones.
AFFIXES = (
    "ization isation ation tion sion ment ness able ible ability ing ings ers est ous ive ity ful less ship ism ist ally "
    "ated ating mis dis non pre pro con com sub inter trans over under micro multi semi anti auto syn chron hyper").split()
# Words in other scripts are not listed; a run of their letters counts as one.
FOREIGN_WORD = re.compile(r"(?:(?![\x00-\u024f])[^\W\d_]){3,}")

KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
NEXT_KEYS = {a + b for row in KEYBOARD_ROWS for a, b in zip(row, row[1:])}
NEXT_KEYS |= {b + a for a, b in NEXT_KEYS}

DATE = re.compile(r"(?:19|20)\d\d(?:[-./]?(?:0[1-9]|1[0-2])(?:[-./]?(?:0[1-9]|[12]\d|3[01]))?)?|"
                  r"(?:0[1-9]|[12]\d|3[01])[-./]?(?:0[1-9]|1[0-2])[-./]?(?:19|20)\d\d")
DATE_GUESSES = log10(365 * 200)
HARD_TO_GUESS = 12.0


def plain_words(tokenizer_spec: str) -> list[str]:
    """Words and parts of words in a tokenizer's vocabulary, common ones first."""
    vocabulary = json.loads(tokenizer_spec)["model"]["vocab"]
    words = (token.removesuffix("</w>") for token in sorted(vocabulary, key=vocabulary.get))
    return list(dict.fromkeys(w for w in words if len(w) > 2 and w.isascii() and w.isalpha()))


def alphabet(value: str) -> int:
    """How many characters there are of the kinds that ``value`` mixes."""
    return max(10, sum(size for size, kind in ((10, r"\d"), (26, r"[a-z]"), (26, r"[A-Z]"), (33, r"[^A-Za-z0-9]"))
                       if re.search(kind, value)))


def guess_counter(words: Iterable[str]) -> Callable[[str], float]:
    """A function giving the base-10 logarithm of the guesses that a value takes
    at least, for an attacker who tries ``words`` in their order. Counting stops
    where a value is hard to guess already."""
    ranks = {word: rank for rank, word in enumerate(dict.fromkeys([*COMMON_WORDS, *AFFIXES, *words]), 1)}
    longest = max(map(len, ranks))
    foreign_guesses = log10(4 * len(ranks))

    def guess_cost(value: str) -> float:
        low, n = value.lower(), len(value)
        any_character = log10(alphabet(value))
        best = [0.0] + [float("inf")] * n
        farthest = 0

        def offer(end: int, cost: float) -> None:
            nonlocal farthest
            farthest = max(farthest, end)
            if cost < best[end]:
                best[end] = cost

        repeat = walk = foreign = 0
        for i in range(n):
            # Every way to the end passes one of these places, so a long value
            # is settled as soon as all of them are hard to reach.
            if i % 64 == 0 and farthest < i + 64 and min(best[i:farthest + 1]) >= HARD_TO_GUESS:
                return HARD_TO_GUESS
            here = best[i]
            offer(i + 1, here + any_character)
            for end in range(i + 2, min(n, i + longest) + 1):
                if rank := ranks.get(low[i:end]):
                    offer(end, here + log10(4 * rank))
            if value[i].isdigit() and (date := DATE.match(value, i)):
                offer(date.end(), here + DATE_GUESSES)
            if foreign <= i:
                word = FOREIGN_WORD.match(value, i)
                foreign = word.end() if word else i + 1
            if foreign - i > 2:
                offer(foreign, here + foreign_guesses)
            if repeat <= i:
                repeat = i + 1
                while repeat < n and value[repeat] == value[i]:
                    repeat += 1
            if repeat - i > 2:
                offer(repeat, here + any_character + log10(repeat - i))
            if walk <= i + 1:
                walk = i + 1
                while walk < n and low[walk - 1:walk + 1] in NEXT_KEYS:
                    walk += 1
            if walk - i > 2:
                offer(walk, here + log10(50 * (walk - i)))
        return best[n]

    return guess_cost


def guarded_values(text: str, guess_cost: Callable[[str], float]) -> Iterator[tuple[int, int]]:
    """Start and end of each value after a credential name that is hard to guess.
    A rejected value may hold the next name, so the search goes on right after
    the name before it. Without a digit, what adjoins the name is the rest of a
    longer name and no value. Ends and digits found for one name serve the next
    ones, so a long run of names is read once."""
    at = end = digit = 0
    while match := CONTEXT.search(text, at):
        at, start = match.end(1), match.end()
        if end < start:
            end = VALUE_END.search(text, start).start()
        if end - start < SHORTEST_VALUE:
            continue
        if digit < start:
            digit = DIGIT.search(text, start).start()
        if (at < start or digit < end) and guess_cost(text[start:end]) >= HARD_TO_GUESS:
            yield start, end
            at = end


def secret_spans(text: str | None, guess_cost: Callable[[str], float]) -> list[tuple[int, int, int]]:
    """``(start, order of the kind, end)`` of every secret, sorted."""
    text = text or ""
    low = text.lower()
    spans = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if any(word in low for word in CONTEXT_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        spans += [(start, 3, end) for start, end in guarded_values(text, guess_cost)]
    return sorted(spans)


KINDS = ("assign", "access", "hex", "guess")


def find_secrets(docs: DataFrame, words: list[str], *, text_col: str = "text") -> DataFrame:
    """``docs`` with a new column ``secrets``: an array of ``kind, start, end``
    in characters, the end exclusive, ordered by start and kind.

    Kinds: ``assign`` (a credential name with its value), ``access`` (cloud
    access key ids), ``hex`` (long hexadecimal strings) and ``guess`` (any other
    value after a credential name that is hard to guess). Spans of different
    kinds may overlap. NULL and empty texts have none. A column ``secrets`` of
    ``docs`` is replaced.

    ``words`` are plain words, common ones first, as ``plain_words`` gives them:
    what they spell is easy to guess."""
    def make():
        guess_cost = guess_counter(words)
        return lambda text: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(text, guess_cost)]

    find = per_value(make, "array<struct<kind:string,start:bigint,end:bigint>>")
    return docs.withColumn("secrets", find(text_col))


def joined_spans(spans: Column | str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_digests(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Secrets in each of the ``documents``: counts, spans, and a digest of the
    spans of fixed format."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"),
                         plain_words(read_tokenizer(tokenizer_dir)))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("secrets", lambda s: s["kind"] != "guess")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined_spans(fixed), 256).alias("base_sha256"), joined_spans("secrets").alias("spans"))
