"""Find benchmark items in documents, allowing for a few changed words.

An item with at most ``k`` changed words, cut into ``k + 1`` pieces, has at
least one piece without a change. All pieces are searched at once with an
Aho-Corasick automaton; around each hit, Myers' bit-parallel algorithm gives
the edit distance in words between the item and the best passage there.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.batches import per_value

# Scripts written without spaces: Thai to Burmese, Khmer, kana and Chinese
# characters. Each letter counts as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
WORDS = re.compile(r"[^\W_]+")
SPLIT_WORDS = re.compile(rf"(?:(?![{UNSPACED}])[^\W_])+|(?![_\W])[{UNSPACED}]")
HAS_UNSPACED = re.compile(f"[{UNSPACED}]")
ITEM_BLOCK_CHARS = 4_000_000


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters and digits, or single characters in scripts
    without spaces."""
    low = (text or "").lower()
    return (SPLIT_WORDS if not low.isascii() and HAS_UNSPACED.search(low) else WORDS).findall(low)


def best_passage(item: list[str], text: list[str]) -> tuple[int, int]:
    """Smallest edit distance between ``item`` and any run of words in
    ``text``, and the end of the first such run (exclusive)."""
    n = len(item)
    places: dict[str, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full, top = (1 << n) - 1, 1 << (n - 1)
    plus, minus, score, best = full, 0, n, (n, 0)
    for at, word in enumerate(text, 1):
        equal = places.get(word, 0)
        zero = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = minus | ~(zero | plus) & full, plus & zero
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(zero | up) & full, up & zero
        if score < best[0]:
            best = (score, at)
    return best


def pieces_of(items: list[tuple], words_per_edit: int) -> dict[str, list[tuple]]:
    """Each piece's text, with the items it is from: ``(item number, first word
    of the piece, error budget)``."""
    pieces: dict[str, list[tuple]] = {}
    for number, (_, words) in enumerate(items):
        budget = len(words) // words_per_edit
        cuts = [i * len(words) // (budget + 1) for i in range(budget + 2)]
        for a, b in zip(cuts, cuts[1:]):
            pieces.setdefault(f" {' '.join(words[a:b])} ", []).append((number, a, budget))
    return pieces


def _matcher(items: list[tuple], words_per_edit: int):
    def make():
        automaton = ahocorasick.Automaton()
        for piece, uses in pieces_of(items, words_per_edit).items():
            automaton.add_word(piece, (len(piece), uses))
        automaton.make_automaton()

        def find(text: str | None) -> list[dict]:
            words = words_of(text)
            line = f" {' '.join(words)} "
            starts = list(accumulate((len(word) + 1 for word in words), initial=0))
            best: dict[int, tuple] = {}
            done: dict[int, int] = {}
            for end, (length, uses) in automaton.iter(line):
                at = bisect_right(starts, end - length + 1) - 1
                for number, offset, budget in uses:
                    item = items[number][1]
                    first = max(0, at - offset - budget)
                    last = at - offset + len(item) + budget
                    if best.get(number, (1,))[0] == 0 or done.get(number) == at - offset:
                        continue
                    done[number] = at - offset
                    distance, stop = best_passage(item, words[first:last])
                    if distance <= budget and (distance, first + stop) < best.get(number, (budget + 1,)):
                        best[number] = (distance, first + stop)
            return [{"item_id": items[n][0], "distance": d, "end_word": e} for n, (d, e) in sorted(best.items())]

        return find

    return make


def item_blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """The query items in blocks of bounded size, read one block at a time."""
    block, size = [], 0
    for row in items.toLocalIterator():
        words = words_of(row.text)
        if words:
            block.append((row.item_id, words))
            size += len(row.text)
        if size >= ITEM_BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id",
                      text_col: str = "text", words_per_edit: int = 8) -> DataFrame:
    """``doc_id, item_id, distance, end_word`` for every document and item of
    ``benchmark`` (``item_id, text``) that it contains with at most one changed,
    missing or added word in ``words_per_edit``; the closest passage counts.

    Case, punctuation and white space do not matter. Items of fewer than
    ``words_per_edit`` words must occur unchanged. In scripts without spaces each
    letter is a word. Items without any word, NULL texts included, match nothing.
    The documents are read once per block of items; an empty benchmark gives no
    rows. Other columns are ignored."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    fields = f"item_id:{benchmark.schema['item_id'].dataType.simpleString()},distance:bigint,end_word:bigint"
    found = [docs.select("doc_id", F.inline(per_value(_matcher(block, words_per_edit), f"array<struct<{fields}>>")("text")))
             for block in item_blocks(benchmark.select("item_id", "text"))]
    if not found:
        return docs.sparkSession.createDataFrame([], f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                                 + fields.replace(":", " "))
    matches = found[0]
    for more in found[1:]:
        matches = matches.unionByName(more)
    return matches


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every item of ``benchmark`` found in each of the ``documents``."""
    return benchmark_matches(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                             spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
