"""Pack tokenised documents into training sequences of a fixed length.

A document longer than one sequence is cut into full sequences and a rest. The
rests are packed by first-fit decreasing, each into the first open sequence
with room for it, found with a tournament tree over the room left in every
sequence. Documents are dealt at random into groups of a set size and each
group is packed on its own, so no task ever sees more than one group.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.batches import per_value

GROUP_PIECES = 16384
BYTES_PER_TOKEN = 4

# Any character whose lower case or composed form may depend on its neighbours,
# or that counts as white space in one library only. Such texts take the
# tokenizer's own path.
UNUSUAL = re.compile(r"[^\t\n\r\x20-\x7e\xa1-\u012f\u0131-\u02ff\u2010-\u2027\u20ac]")


class WordTokenizer:
    """Token ids of whole texts, as little-endian unsigned 32-bit integers.

    A tokenizer that lower-cases and encodes each word on its own gives a word
    the same ids everywhere, so ids are kept by word. Other tokenizers, and
    unusual texts, are encoded as they are."""

    KEPT_WORDS = 500_000

    def __init__(self, spec: str) -> None:
        self.tokenizer = Tokenizer.from_str(spec)
        config = json.loads(spec)
        self.special = [t["content"] for t in config["added_tokens"]]
        suffix = config["model"].get("end_of_word_suffix")
        steps = [s["type"] for s in (config["normalizer"] or {}).get("normalizers", [])]
        splits = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        self.by_word = bool(steps == ["NFC", "Replace", "Lowercase"] and suffix
                            and splits[0].get("type") == "Split" and splits[0]["behavior"] == "Removed")
        if self.by_word:
            self.parts = regex.compile(splits[0]["pattern"]["Regex"])
            vocabulary = self.tokenizer.get_vocab()
            self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Encode words in one call and cut the ids where each word ends."""
        ids = self.encode(" ".join(words))
        part_ends = np.flatnonzero(self.ends[ids]) + 1
        parts = np.cumsum([len(self.parts.findall(w)) for w in words])
        ends, raw = (4 * part_ends[parts - 1]).tolist(), ids.tobytes()
        return {w: raw[a:b] for w, a, b in zip(words, [0, *ends], ends)}

    def __call__(self, text: str) -> bytes:
        if not self.by_word or UNUSUAL.search(text) or any(s in text for s in self.special):
            return self.encode(text).tobytes()
        words = text.lower().split()
        found = list(map(self.known.get, words))
        if None in found:
            learned = self._learn(list({w for w, ids in zip(words, found) if ids is None}))
            if len(self.known) + len(learned) <= self.KEPT_WORDS:
                self.known.update(learned)
            found = [learned[w] if ids is None else ids for w, ids in zip(words, found)]
        return b"".join(found)


@lru_cache(maxsize=1)
def word_tokenizer(spec: str) -> WordTokenizer:
    """One tokenizer, with the words it knows, per Python worker."""
    return WordTokenizer(spec)


def cut_document(ids: bytes, length: int, with_ids: bool) -> list[tuple]:
    """Full sequences and the rest: ``(start, length, crc32[, ids])``."""
    pieces = []
    for at in range(0, len(ids), 4 * length):
        piece = ids[at:at + 4 * length]
        pieces.append((at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
                      + ((np.frombuffer(piece, "<u4").tolist(),) if with_ids else ()))
    return pieces


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item. ``room`` is a tournament tree: its leaves
    hold the room left in each bin, every inner node the most room below it."""
    n = len(lengths)
    leaves = 1 << max(0, n - 1).bit_length()
    room, sizes = [capacity] * (2 * leaves), lengths.tolist()
    bins, offsets = np.zeros(n, "int64"), np.zeros(n, "int64")
    for item in np.argsort(-lengths, kind="stable").tolist():
        size, node = sizes[item], 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer_spec: str, *, id_col: str = "doc_id",
                   text_col: str = "text", length: int = 2048, end_id: int = 1,
                   with_ids: bool = False) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset`` and, on request, ``token_ids``.

    ``tokenizer_spec`` is the JSON text of a tokenizer. Every document ends with
    ``end_id``, so a NULL or empty text gives one piece of one token. Repeated
    rows are packed as often as they occur; other columns are ignored."""
    shape = "start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint"
    shape += ",token_ids:array<bigint>" if with_ids else ""
    end = np.asarray([end_id], "<u4").tobytes()

    def make():
        encode = word_tokenizer(tokenizer_spec)
        return lambda text: cut_document(encode(text or "") + end, length, with_ids)

    # About one piece for each document's rest, and one for each full sequence.
    rows, size = docs.agg(F.count("*"), F.sum(F.octet_length(text_col))).first()
    groups = max(1, (rows + (size or 0) // (BYTES_PER_TOKEN * length)) // (GROUP_PIECES // 2))
    pieces = (docs.select(F.col(id_col).alias("doc_id"), per_value(make, f"array<struct<{shape}>>")(text_col).alias("cut"))
              .select("doc_id", F.inline("cut"))
              .withColumn("sequence_id", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups))))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start"], ignore_index=True)
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), length)
        return group.assign(sequence_id=group["sequence_id"] * (1 << 24) + bins, offset=offsets)

    doc_id = pieces.schema["doc_id"].dataType.simpleString()
    return pieces.groupBy("sequence_id").applyInPandas(
        pack, f"doc_id:{doc_id},{shape},sequence_id:bigint,offset:bigint")


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          read_tokenizer(tokenizer_dir))


def read_tokenizer(folder: str | None = None) -> str:
    """JSON text of the lower-casing word tokenizer in ``folder``, by default
    the folder that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()
