"""Packing of documents into training sequences of a fixed number of tokens, by best fit.

Documents longer than a sequence are cut into full sequences and a rest. The pieces are then
matched to the gaps of open sequences in synchronous rounds: both are sorted by size, a sweep finds
for the longest waiting pieces the smallest gap that holds them, pieces of equal length that want
equal gaps are told apart by their rank, and the gaps are updated for the next round.

Pieces of equal length are alike, so a round works on runs of equal lengths and equal gaps: at most
as many as a sequence has tokens, whatever the number of documents. Spark ranks the pieces within
their length, counts them, and gives every piece its place.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from bisect import bisect_left, insort

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.llm.common import documents, id_and_text, map_batches, stored

END_OF_TEXT = 2
CACHED = 500_000
#: A space or line break within white space, where cutting would change the tokens.
WITHIN_SPACE = re.compile(r"\s[ \n](?:\s|\Z)")
#: How the vocabulary cuts text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteBpe:
    """Fast encoder for a tokenizers file of byte-level BPE: remembers the ids of frequent words."""

    def __init__(self, tokenizer_json: str):
        import tiktoken

        model = json.loads(tokenizer_json)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(byte[c] for c in token): number for token, number in model["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {token: number for token, number in ranks.items() if number not in self.special.values()}
        self.bpe = tiktoken.Encoding("packing", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=self.special)
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if WITHIN_SPACE.search(text) or any(s in text for s in self.special):
            return array("I", self.bpe.encode(text, allowed_special="all")).tobytes()
        first, *rest = text.replace("\n", " \n").split(" ")
        known = self.known
        return array("I", self.bpe.encode_ordinary(first)).tobytes() + b"".join([known[w] if w in known else self._word(w) for w in rest])

    def _word(self, word: str) -> bytes:
        """Ids of a word with the space before it, or of a line break and the word after it."""
        ids = array("I", self.bpe.encode_ordinary(word if word[:1] == "\n" else f" {word}")).tobytes()
        if len(self.known) < CACHED and len(word) < 100:
            self.known[word] = ids
        return ids


def token_pieces(df: DataFrame, tokenizer_file: str, max_tokens: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token sequence of each text, ended by id 2, in pieces of at most ``max_tokens``.

    Returns (<id_col>, piece, start, length, ids): a longer text's first piece is what is left after
    cutting full pieces from its end; ``ids`` are little-endian unsigned 32-bit. Null counts as empty.
    """
    return _pieces(df, tokenizer_file, max_tokens, id_col, text_col, "ids binary", lambda ids: ids)


def _pieces(df: DataFrame, tokenizer_file: str, max_tokens: int, id_col: str, text_col: str, column: str, value) -> DataFrame:
    rows = id_and_text(df, id_col, text_col)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def cutter():
        bpe = ByteBpe(tokenizer_json)
        end = array("I", [END_OF_TEXT]).tobytes()

        def cut(batch: dict) -> dict:
            out = []
            for number, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                ids = bpe.encode(text or "") + end
                n = len(ids) // 4
                starts = [0, *range(n % max_tokens or max_tokens, n, max_tokens)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n], strict=True)):
                    out.append((number, piece, a, b - a, value(ids[4 * a : 4 * b])))
            return dict(zip("abcde", map(list, zip(*out, strict=True)), strict=True)) if out else {}

        return cut

    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, piece int, start long, length long, {column}"
    return map_batches(rows, cutter, schema).withColumnRenamed("id", id_col)


def plan_sequences(counts: dict[int, int], max_tokens: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length into sequences of ``max_tokens``.

    Returns runs (length, first rank, last rank, first sequence, offset): the pieces of that length
    with those ranks go to consecutive sequences, all at the same offset.
    """
    waiting = {length: (0, n) for length, n in counts.items() if n}
    gaps: list[tuple[int, int, int]] = []  # sorted runs (gap, first sequence, number)
    placed, sequences = [], 0
    while waiting:
        opened: list[tuple[int, int, int]] = []
        for length in sorted(waiting, reverse=True):
            rank, n = waiting.pop(length)
            while n and (k := bisect_left(gaps, (length,))) < len(gaps):
                gap, sequence, free = gaps.pop(k)
                used = min(n, free)
                placed.append((length, rank, rank + used - 1, sequence, max_tokens - gap))
                if free > used:
                    insort(gaps, (gap, sequence + used, free - used))
                if gap > length:
                    opened.append((gap - length, sequence, used))
                rank, n = rank + used, n - used
            if n:
                waiting[length] = (rank, n)
                # Shorter pieces wait for the gaps that this round has made, or will make.
                if opened:
                    break
                # A new sequence holds as many pieces of this length as fit; the last may hold fewer.
                fit = max_tokens // length
                full, rest = divmod(n, fit)
                for size, number in ((fit, full), (rest, 1)):
                    if size and number:
                        for i in range(size):
                            placed.append((length, rank, rank + number - 1, sequences, i * length))
                            rank += number
                        if max_tokens > size * length:
                            opened.append((max_tokens - size * length, sequences, number))
                        sequences += number
                del waiting[length]
                break
        for run in opened:
            insort(gaps, run)
    return placed


def pack_pieces(pieces: DataFrame, keys: list[str], max_tokens: int, parts: int = 64) -> DataFrame:
    """Add (sequence_id, offset) to pieces with a ``length`` from 1 to ``max_tokens``.

    ``keys`` identify a piece; rows that repeat them are packed as pieces of their own. Each piece
    is ranked within its length in ``parts`` parts, so one very common length is shared by many
    tasks. ``pieces`` is read twice and must give the same rows each time.
    """
    spark = pieces.sparkSession
    split = pieces.withColumn("_part", F.pmod(F.xxhash64(*keys), F.lit(parts)))
    counts = split.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n")).collect()  # max_tokens x parts at most
    before: dict[int, int] = {}
    ranks = []
    for row in sorted(counts):
        ranks.append((row["length"], row["_part"], before.get(row["length"], 0)))
        before[row["length"]] = before.get(row["length"], 0) + row["_n"]
    first = spark.createDataFrame(ranks, "length long, _part long, _before long")
    runs = spark.createDataFrame(plan_sequences(before, max_tokens), "length long, _from long, _to long, _sequence long, offset long")
    own = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*keys)) - 1
    ranked = split.withColumn("_own", own).join(F.broadcast(first), ["length", "_part"])
    ranked = ranked.withColumn("_rank", F.col("_own") + F.col("_before"))
    inside = F.col("_rank").between(F.col("_from"), F.col("_to"))
    placed = ranked.join(F.broadcast(runs.withColumnRenamed("length", "_length")), (F.col("length") == F.col("_length")) & inside)
    place = (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id")
    return placed.select(*pieces.columns, place, "offset")


def pack_documents(df: DataFrame, tokenizer_file: str, max_tokens: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every text into sequences of at most ``max_tokens`` tokens.

    Returns per piece (<id_col>, piece, start, length, ids_crc32, sequence_id, offset); see
    :func:`token_pieces` for the pieces. A null or empty text is one piece of one token. An empty
    table gives an empty result.
    """
    pieces = _pieces(df, tokenizer_file, max_tokens, id_col, text_col, "ids_crc32 long", zlib.crc32)
    return pack_pieces(stored(pieces, "token-pieces"), [id_col, "piece"], max_tokens)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens; the vocabulary lies in ``TOKENIZER_DIR``."""
    return pack_documents(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
