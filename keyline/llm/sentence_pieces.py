"""SentencePiece encoding and decoding that keeps track of the source: every piece knows its bytes.

A model's compiled character map replaces the longest known prefix at each position of a text. The
replacement records where each resulting character came from, so a piece of the normalised text can be
projected back to a span of bytes of the original.

No piece of a vocabulary holds a space after another character, so the normalised text can be cut into
words, which repeat often. The library merges the pieces of each new word; its ids are remembered.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from keyline.llm.common import documents, id_and_text, map_batches

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
CACHED = 800_000

codecs.register_error("each byte", lambda e: ("�" * (e.end - e.start), e.end))


def message_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
            yield number, message[at : at + size]
            at += size


def message(number: int, value: bytes) -> bytes:
    """A field of a protocol buffer message that holds fewer than 128 bytes."""
    return bytes([number << 3 | 2, len(value)]) + value


class CharacterMap:
    """A compiled character map: a double-array trie of UTF-8 keys, and their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.texts = compiled[4 + size :]
        self.pairs: dict[int, bool] = {}

    def longest(self, key: bytes) -> tuple[int, str | None, bool]:
        """(bytes matched, replacement, whether the trie goes on after ``key``) for the longest prefix in the map."""
        matched, text, node = 0, None, self._children(0)
        for i, byte in enumerate(key):
            unit = self.units[node ^ byte]
            if unit & 0x800000FF != byte:
                return matched, text, False
            node ^= byte
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                matched, text = i + 1, self.texts[start : self.texts.index(b"\0", start)].decode()
        return matched, text, True

    def _offset(self, unit: int) -> int:
        return unit >> 10 << ((unit & 512) >> 6)

    def _children(self, node: int) -> int:
        return node ^ self._offset(self.units[node])

    def may_begin(self, text: str) -> np.ndarray:
        """The positions where a key may begin, told by two characters."""
        codes = np.frombuffer((text + "\0").encode("utf-32-le"), np.uint32).astype(np.int64)
        pairs, place = np.unique(codes[:-1] << 21 | codes[1:], return_inverse=True)
        for pair in pairs.tolist():
            if pair not in self.pairs:
                first, second = chr(pair >> 21).encode(), chr(pair & 0x1FFFFF).encode()
                self.pairs[pair] = self.longest(first)[0] > 0 or self.longest(first + second)[2]
        return np.flatnonzero(np.array([self.pairs[p] for p in pairs.tolist()], bool)[place])

    def replace(self, text: str, starts: np.ndarray) -> tuple[str, np.ndarray]:
        """The text with keys replaced, and where each of its characters starts in the source."""
        parts, places, done = [], [], 0
        for at in self.may_begin(text).tolist() if self.units and text else ():
            if at < done:
                continue
            key = text[at : at + 64].encode()  # no key is nearly as long
            matched, new, _ = self.longest(key)
            if matched:
                parts += [text[done:at], new]
                places += [starts[done:at], np.full(len(new), starts[at])]
                done = at + len(key[:matched].decode())
        return "".join([*parts, text[done:]]), np.concatenate([*places, starts[done:]])


class SentencePieces:
    """Encoder and decoder for a SentencePiece model of the BPE kind."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        pieces, spec, kind = [], {}, 1
        for number, value in message_fields(model):
            if number == 1:
                pieces.append({3: NORMAL} | dict(message_fields(value)))
            elif number == 2:
                trainer = dict(message_fields(value))
                kind = trainer.get(3, 1)
                if trainer.get(24):
                    raise ValueError("models that put spaces after words aren't supported")
            elif number == 3:
                spec |= dict(message_fields(value))
        if kind != 2 or any(p[3] not in (NORMAL, UNKNOWN, CONTROL, BYTE) for p in pieces):
            raise ValueError("only BPE models without user-defined or unused pieces are supported")
        self.map = CharacterMap(spec.get(2, b""))
        self.prefix, self.squeeze, self.escape = (bool(spec.get(n, 1)) for n in (3, 4, 5))

        names = [p[1].decode() for p in pieces]
        # merges words that are normalised already: no map, no space before, white space kept
        self.library = SentencePieceProcessor(model_proto=model + message(3, message(2, b"") + bytes([24, 0, 32, 0, 40, 0])))

        # a byte stands for itself, and the first byte of a character for the character
        value = {i: int(name[3:5], 16) for i, name in enumerate(names) if pieces[i][3] == BYTE}
        self.follows = np.array([0x80 <= value.get(i, 0) < 0xC0 for i in range(len(names))])
        self.characters = np.array([0 if self.follows[i] else 1 if i in value else len(name) for i, name in enumerate(names)])
        self.opens = np.array([name.startswith(SPACE) for name in names])
        shown = [bytes([value[i]]) if i in value else "" if p[3] == CONTROL else " ⁇ " if p[3] == UNKNOWN else name.replace(SPACE, " ") for i, (name, p) in enumerate(zip(names, pieces, strict=True))]
        self.shown = [s if isinstance(s, bytes) else s.encode() for s in shown]
        self.digits = [str(i) for i in range(len(names))]

        # words can be cut before spaces and stops, and around line breaks, if no piece reaches over
        joined = {pair for name, p in zip(names, pieces, strict=True) if p[3] == NORMAL for pair in zip(name, name[1:], strict=False)}
        self.cut_spaces = not any(b == SPACE != a for a, b in joined)
        self.cut_lines = not any("\n" in pair for pair in joined)
        stops = "".join(c for c in ",.;:!?" if not any(b == c and a.isalnum() for a, b in joined))
        self.stop = re.compile(rf"(?<=[A-Za-z0-9])([{stops}])" if stops else "(?!)")
        self.known: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and the byte of the source where each of its characters starts, ended by the last one's end."""
        if text.isascii():
            starts = np.arange(len(text) + 1)
        else:
            data = np.frombuffer(text.encode(), np.uint8)
            starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        end = starts[-1]
        normal, places = self.map.replace(text, starts[:-1])
        if self.squeeze:
            blank = np.frombuffer(normal.encode("utf-32-le"), np.uint32) == 32
            keep = ~(blank & np.append(True, blank[:-1])) if len(blank) else blank
            if keep.any() and blank[last := int(np.flatnonzero(keep)[-1])]:
                keep[last], end = False, places[last]
            normal, places = "".join(map(normal.__getitem__, np.flatnonzero(keep).tolist())), places[keep]
        if self.prefix and text and (normal or not self.squeeze):
            normal, places = " " + normal, np.append(places[:1] if len(places) else [0], places)
        return normal.replace(" ", SPACE) if self.escape else normal, np.append(places, end)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids and spans: the first byte of each piece in the source, and the one after its last.

        A character outside the vocabulary is written as its bytes; the last of them has its span.
        """
        normal, places = self.normalise(text)
        words = self._words(normal)
        if len(self.known) > CACHED:
            self.known = {}
        new = [*set(words).difference(self.known)]
        for word, ids in zip(new, self.library.encode(new, num_threads=1), strict=True):
            self.known[word] = np.array(ids, np.uint32).tobytes()
        ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint32)
        to = np.cumsum(self.characters[ids])
        to[:-1] -= self.follows[ids[1:]]
        return ids, np.stack([places[np.append(0, to[:-1])], places[to]], 1) if len(ids) else np.zeros((0, 2), int)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that encoding puts first."""
        text = b"".join(map(self.shown.__getitem__, ids.tolist())).decode("utf-8", "each byte")
        if not (self.prefix or self.squeeze) or not len(ids) or not self.opens[ids[0]]:
            return text
        return text.lstrip(" ") if self.squeeze else text[1:]

    def _words(self, normal: str) -> list[str]:
        if not self.cut_spaces:
            return [normal] if normal else []
        if self.cut_lines and "\0" not in normal and SPACE * 2 not in normal:
            normal = self.stop.sub("\0\\1", normal.replace("\n", "\0\n\0").replace(SPACE, "\0" + SPACE))
            return [w for w in normal.split("\0") if w]
        return re.findall(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+" if self.cut_lines else f"{SPACE}*[^{SPACE}]+|{SPACE}+", normal)


def encode_pieces(df: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row: (<id_col>, ids, starts, ends, decoded).

    ``ids`` are the piece ids of the whole text; the bytes ``starts[i]`` to ``ends[i] - 1`` of the text in
    UTF-8 became piece ``i``. ``decoded`` is the text of the ids. A null or empty text has no ids. Repeated
    rows and null ids are kept as they are; an empty table gives an empty result.
    """

    def lists(_: SentencePieces, ids: np.ndarray, spans: np.ndarray, text: str) -> tuple:
        return ids, spans[:, 0], spans[:, 1], text

    return _encoded(df, model_file, id_col, text_col, "ids array<int>, starts array<long>, ends array<long>, decoded string", lists)


def piece_digests(df: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As :func:`encode_pieces`, but (<id_col>, n_tokens, ids_sha256, decoded_sha256, spans_crc32).

    The ids are hashed as decimal numbers joined by commas, the spans as little-endian unsigned 64-bit
    pairs (start, end).
    """

    def digest(model: SentencePieces, ids: np.ndarray, spans: np.ndarray, text: str) -> tuple:
        listed = ",".join(map(model.digits.__getitem__, ids.tolist()))
        return len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest(), zlib.crc32(spans.astype("<u8").tobytes())

    return _encoded(df, model_file, id_col, text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string, spans_crc32 long", digest)


def _encoded(df: DataFrame, model_file: str, id_col: str, text_col: str, columns: str, result: Callable) -> DataFrame:
    rows = id_and_text(df, id_col, text_col)
    with open(model_file, "rb") as f:
        model = f.read()
    names = [c.split()[0] for c in columns.split(", ")]

    def encoder(pieces: SentencePieces) -> Callable[[dict], dict]:
        def encode(batch: dict) -> dict:
            found = []
            for text in batch["text"]:
                ids, spans = pieces.encode(text or "")
                found.append(result(pieces, ids, spans, pieces.decode(ids)))
            return {"id": batch["id"], **{name: [x[i] for x in found] for i, name in enumerate(names)}}

        return encode

    id_type = rows.schema["id"].dataType.simpleString()
    kept = (f"sentence pieces {zlib.crc32(model)}", lambda: SentencePieces(model))
    return map_batches(rows, encoder, f"id {id_type}, {columns}", kept).withColumnRenamed("id", id_col)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece counts and digests of every document; the model lies in ``TOKENIZER_DIR``."""
    return piece_digests(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
