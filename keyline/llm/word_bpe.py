"""Byte-pair encoding and decoding with a word-level vocabulary, split at forced boundaries.

Two neighbouring bytes that stand together in no token of the vocabulary can never be merged, so
the text can be cut between them without changing its encoding. Such cuts (all white space is one)
turn a text of any length into short fragments that are encoded on their own and repeat often.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import zlib
from array import array

from pyspark.sql import DataFrame, SparkSession

from keyline.llm.common import documents, id_and_text, map_batches

#: White space as the vocabulary's normaliser sees it (Unicode White_Space).
SPACES = re.compile("[\t-\r \x85\xa0  -     　]+")
CACHED = 600_000


class WordBpe:
    """Encoder and decoder for a tokenizers file of byte-level BPE with marked word ends."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        model = json.loads(tokenizer_json)
        self.normalise = Tokenizer.from_str(tokenizer_json).normalizer.normalize_str
        self.words = Tokenizer.from_str(tokenizer_json).pre_tokenizer.pre_tokenize_str
        self.end = model["model"]["end_of_word_suffix"] or ""
        self.vocabulary = model["model"]["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["model"]["merges"])}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.special_text = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        names = self.vocabulary | self.special
        self.tokens = [""] * (max(names.values()) + 1)
        for name, number in names.items():
            self.tokens[number] = name
        bare = (t.removesuffix(self.end) if self.end else t for t in self.vocabulary)
        self.joined = {pair for t in bare for pair in zip(t, t[1:], strict=False)}
        # a word never holds these stops; cutting before them leaves chunks that repeat more often
        stops = "".join(c for c in ",.;:!?" if len(self.words(f"a{c}")) == 2)
        self.stop = re.compile(rf"(?<=[A-Za-z0-9])([{stops}])" if stops else "(?!)")
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        self.byte = dict.fromkeys(shown) | {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in shown)}
        self.byte = {b: new or b for b, new in self.byte.items()}
        self.fragments: dict[tuple[str, bool], list[int]] = {}
        self.chunks: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        found = self.chunks
        return b"".join([found[c] if c in found else self._chunk(c) for c in SPACES.split(self.stop.sub(r" \1", text))])

    def decode(self, ids: bytes) -> str:
        """The tokens' texts, one space between them."""
        numbers = array("I")
        numbers.frombytes(ids)
        return " ".join(map(self.tokens.__getitem__, numbers))

    def _chunk(self, chunk: str) -> bytes:
        """Encode a piece of text without white space."""
        ids, at = array("I"), 0
        for special in self.special_text.finditer(chunk):
            self._plain(chunk[at : special.start()], ids)
            ids.append(self.special[special[0]])
            at = special.end()
        self._plain(chunk[at:], ids)
        out = ids.tobytes()
        if len(chunk) < 100:
            if len(self.chunks) >= CACHED:
                self.chunks.clear()
            self.chunks[chunk] = out
        return out

    def _plain(self, chunk: str, ids: array) -> None:
        if not chunk:
            return
        if chunk.isalpha() and max(chunk) < "ɐ":  # Latin letters are one word, and composed already
            words = [chunk.lower().encode().decode("latin-1").translate(self.byte)]
        else:
            words = [w for w, _ in self.words(self.normalise(chunk))]
        for word in words:
            start = 0
            for i in range(1, len(word) + 1):
                if i == len(word) or (word[i - 1], word[i]) not in self.joined:
                    ids.extend(self._fragment(word[start:i], i == len(word)))
                    start = i

    def _fragment(self, fragment: str, last: bool) -> list[int]:
        """Encode a fragment that no merge can leave; ``last``: it ends its word."""
        ids = self.fragments.get((fragment, last))
        if ids is None:
            ids = [self.vocabulary[s] for s in self._merged(fragment, last)]
            if len(fragment) < 100:
                if len(self.fragments) >= CACHED:
                    self.fragments.clear()
                self.fragments[fragment, last] = ids
        return ids

    def _merged(self, fragment: str, last: bool) -> list[str]:
        """Join the pair of lowest rank, the leftmost first, until none is left."""
        parts = [*fragment]
        if last:
            parts[-1] += self.end
        return self._merged_by_heap(parts) if len(parts) > 50 else self._merged_by_scan(parts)

    def _merged_by_scan(self, parts: list[str]) -> list[str]:
        get, none = self.ranks.get, len(self.ranks)
        found = [get(pair, none) for pair in zip(parts, parts[1:], strict=False)]
        while found and (rank := min(found)) < none:
            i = found.index(rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del found[i]
            if i < len(found):
                found[i] = get((parts[i], parts[i + 1]), none)
            if i:
                found[i - 1] = get((parts[i - 1], parts[i]), none)
        return parts

    def _merged_by_heap(self, parts: list[str | None]) -> list[str]:
        n, ranks = len(parts), self.ranks
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        heap = [(ranks[p], i, *p) for i, p in enumerate(zip(parts, parts[1:], strict=False)) if p in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = a + b, None, after[j]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (rank := ranks.get((parts[k], parts[after[k]]))) is not None:
                    heapq.heappush(heap, (rank, k, parts[k], parts[after[k]]))
        return [p for p in parts if p is not None]


def encode_documents(df: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row: (<id_col>, ids, decoded). ``ids`` holds little-endian unsigned 32-bit token ids
    of the whole text, ``decoded`` their decoding. Null and empty texts have no ids."""
    return _encoded(df, tokenizer_file, id_col, text_col, "ids binary, decoded string", lambda ids, text: (ids, text))


def encoding_digests(df: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As :func:`encode_documents`, but (<id_col>, n_tokens, ids_sha256, decoded_sha256)."""

    def digest(ids: bytes, text: str) -> tuple:
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    return _encoded(df, tokenizer_file, id_col, text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def _encoded(df: DataFrame, tokenizer_file: str, id_col: str, text_col: str, columns: str, result) -> DataFrame:
    rows = id_and_text(df, id_col, text_col)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    names = [c.split()[0] for c in columns.split(", ")]

    def encoder(bpe: WordBpe):
        def encode(batch: dict) -> dict:
            found = []
            for text in batch["text"]:
                ids = bpe.encode(text or "")
                found.append(result(ids, bpe.decode(ids)))
            return {"id": batch["id"], **{name: [x[i] for x in found] for i, name in enumerate(names)}}

        return encode

    id_type = rows.schema["id"].dataType.simpleString()
    kept = (f"word-level BPE {zlib.crc32(tokenizer_json.encode())}", lambda: WordBpe(tokenizer_json))
    return map_batches(rows, encoder, f"id {id_type}, {columns}", kept).withColumnRenamed("id", id_col)


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document; the vocabulary lies in ``TOKENIZER_DIR``."""
    return encoding_digests(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
