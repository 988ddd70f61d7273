"""Personal data in text: e-mail and IP addresses, card and phone numbers, and identifiers like them.

Fixed formats give the first entities. The words before them are lexical patterns; patterns and the
identifiers they precede form a graph, which Spark scores in rounds: a pattern is as good as the
identifiers it finds, an identifier as likely as its best pattern. Identifiers of unknown format
after good patterns are found as well, and lead to further patterns until there are no more. Long
keys, as in ``token = "3f9c..."``, count as good identifiers from the start.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.common import documents, id_and_text, map_batches, stored

KINDS = ("email", "ip", "card", "phone", "id")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]++")
BEFORE = re.compile(r"\w{0,30}\W{0,10}\Z")
KEY = re.compile(r"(?=[0-9-]*[A-Za-z])(?:[A-Za-z0-9]{20,}|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12})")
WORD = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
#: Letters and digits with separators between them, as in 123-45-6789, are one identifier up to this length.
LONGEST_JOINED = 100


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def formatted_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every match of a fixed format, sorted; kinds are places in ``KINDS``."""
    spans, at, last = [], text.find("@"), 0
    while at >= 0:
        domain, start = DOMAIN.match(text, at + 1), at
        while domain and start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            last = domain.end()
            spans.append((start, 0, last))
        at = text.find("@", max(at + 1, last))
    for m in IP.finditer(text):
        if "." in m[0] and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def separates(text: str, i: int) -> bool:
    """Whether a hyphen, or a point or slash between digits, joins the characters around it."""
    if text[i] not in "-./" or not 0 < i < len(text) - 1:
        return False
    sides = text[i - 1], text[i + 1]
    return all(c in WORD for c in sides) and (text[i] == "-" or all(c in "0123456789" for c in sides))


def other_identifiers(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """(start, end) of runs of 6 or more letters and digits with at least four digits, outside ``spans``.

    A run goes on across separators, unless it then gets too long or meets one of ``spans``.
    """
    found, last, k = [], 0, 0
    taken = [*spans, (len(text) + 1, 0, len(text) + 1)]
    covered = 0
    for m in DIGITS.finditer(text):
        if m.start() < last:
            continue
        while taken[k][0] < m.start():
            covered = max(covered, taken[k][2])
            k += 1
        for joined in (True, False):
            start, end = m.start(), m.end()
            longest = LONGEST_JOINED if joined else len(text)
            while start > last and m.start() - start < longest and (text[start - 1] in WORD or joined and start - 1 > last and separates(text, start - 1)):
                start -= 1
            while end < len(text) and end - start <= longest and (text[end] in WORD or joined and separates(text, end)):
                end += 1
            free = start >= covered and taken[k][0] >= end
            if free and 6 <= end - start <= longest and sum(c in "0123456789" for c in text[start:end]) >= 4:
                found.append((start, end))
                break
        last = end
    return found


def pattern_before(text: str, start: int) -> str:
    """The word before a place and the characters between, lower-cased, with digits as 0."""
    return DIGITS.sub("0", BEFORE.search(text[max(0, start - 40) : start])[0].lower())


def find_personal_data(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 3, least_score: float = 0.8, least_seeds: int = 3
) -> DataFrame:
    """For each row: (<id_col>, formatted, discovered), arrays of (start, kind, end) in code points.

    ``formatted`` holds the matches of fixed formats, ``discovered`` the identifiers after a pattern
    that precedes at least ``least_seeds`` different formatted entities, long keys or identifiers
    discovered by other patterns, and whose identifiers score ``least_score`` on average. Null and empty texts have neither. Rows that repeat an id are
    searched on their own, unless their texts are equal too.
    """
    found = _searched(id_and_text(df, id_col, text_col), rounds, least_score, least_seeds)
    return found.select(F.col("id").alias(id_col), "formatted", "discovered")


def _searched(rows: DataFrame, rounds: int = 3, least_score: float = 0.8, least_seeds: int = 3) -> DataFrame:
    """(id, text_hash, formatted, discovered) of rows (id, text)."""
    rows = rows.withColumn("text_hash", F.xxhash64("text"))

    def scanner():
        def scan(batch: dict) -> dict:
            formatted, mentions = [], []
            for text in batch["text"]:
                spans = formatted_spans(text or "")
                others = other_identifiers(text or "", spans) if text else []
                formatted.append([{"start": a, "kind": k, "end": b} for a, k, b in spans])
                mentions.append(
                    [
                        {"start": a, "end": b, "known": known, "seed": known or bool(KEY.fullmatch(text, a, b)), "pattern": pattern_before(text, a), "name": hashlib.md5(text[a:b].encode()).hexdigest()}
                        for a, b, known in [*((a, b, True) for a, _, b in spans), *((a, b, False) for a, b in others)]
                    ]
                )
            return {"id": batch["id"], "text_hash": batch["text_hash"], "formatted": formatted, "mentions": mentions}

        return scan

    span = "array<struct<start: int, kind: int, end: int>>"
    mention = "array<struct<start: int, end: int, known: boolean, seed: boolean, pattern: string, name: string>>"
    id_type = rows.schema["id"].dataType.simpleString()
    found = stored(map_batches(rows, scanner, f"id {id_type}, text_hash long, formatted {span}, mentions {mention}"), "entity-mentions")
    mentions = found.select("id", "text_hash", F.explode("mentions").alias("m")).select("id", "text_hash", "m.*")
    edges = stored(mentions.groupBy("pattern", "name").agg(F.max("seed").alias("known")), "entity-patterns")
    good = _good_patterns(edges, rounds, least_score, least_seeds)
    discovered = mentions.filter("not known").join(good, "pattern").select("id", "text_hash", F.struct("start", F.lit(KINDS.index("id")).alias("kind"), "end").alias("s"))
    discovered = discovered.groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.collect_set("s").alias("discovered"))
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    out = found.join(discovered, same, "left").select("id", "text_hash", "formatted", "discovered")
    return out.withColumn("discovered", F.coalesce("discovered", F.array().cast(span)))


def _good_patterns(edges: DataFrame, rounds: int, least_score: float, least_seeds: int) -> DataFrame:
    """The good patterns in the graph of patterns and identifiers (pattern, name, known).

    What good patterns find is known when the graph is scored again, until no pattern is added.
    """
    known, before = edges, 0
    while True:
        good = stored(_scored_patterns(known, rounds, least_score, least_seeds), "good-patterns")
        if (n := good.count()) == before:
            return good
        before = n
        names = edges.join(good, "pattern").select("name", F.lit(True).alias("found")).distinct()
        known = edges.join(names, "name", "left").select("pattern", "name", (F.col("known") | F.col("found").isNotNull()).alias("known"))


def _scored_patterns(edges: DataFrame, rounds: int, least_score: float, least_seeds: int) -> DataFrame:
    scored = edges.withColumn("score", F.col("known").cast("double"))
    for n in range(rounds):
        patterns = scored.groupBy("pattern").agg(F.avg("score").alias("quality"), F.sum(F.col("known").cast("int")).alias("seeds"))
        patterns = patterns.filter(F.col("seeds") >= least_seeds)
        if n < rounds - 1:
            names = edges.join(patterns, "pattern").groupBy("name").agg(F.max("quality").alias("best"))
            best = F.when(F.col("known"), 1.0).otherwise(F.coalesce("best", F.lit(0.0)))
            scored = edges.join(names, "name", "left").select("pattern", "name", "known", best.alias("score"))
    return patterns.filter(F.col("quality") >= least_score).select("pattern")


def mask_personal_data(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` with every span of personal data in ``text_col`` replaced by its kind, as ``[EMAIL]``.

    Spans that overlap are replaced as one. Rows and other columns stay as they are.
    """
    found = _searched(id_and_text(df, id_col, text_col)).withColumn("spans", F.concat("formatted", "discovered"))
    found = found.filter(F.size("spans") > 0).dropDuplicates(["id", "text_hash"]).select(F.col("id").alias("of"), F.col("text_hash").alias("hash"), "spans")
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    joined = rows.join(found, F.col("id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("hash")), "left")
    # the text between spans, and a mark for each span that starts after all before it have ended
    ordered = F.array_sort("spans")
    step = F.aggregate(
        ordered,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("done")),
        lambda state, s: F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(s["start"] < state["at"], state["done"])
            .otherwise(F.concat(state["done"], F.substring("text", state["at"] + 1, s["start"] - state["at"]),
                                F.lit("["), F.element_at(F.array(*(F.lit(k.upper()) for k in KINDS)), s["kind"] + 1), F.lit("]")))
            .alias("done"),
        ),
    )
    masked = joined.withColumn("step", F.when(F.col("spans").isNotNull(), step))
    whole = F.concat("step.done", F.substring("text", F.col("step.at") + 1, F.length("text")))
    text = F.when(F.col("step").isNull(), F.col("text")).otherwise(whole)
    return masked.select(*[(text if c == text_col else F.col("row")[c]).alias(c) for c in df.columns])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the fixed formats, and all spans."""
    found = find_personal_data(documents(spark, data_dir))
    names = F.array(*(F.lit(k) for k in KINDS))

    def listed(spans):
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("formatted", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("formatted")), 256).alias("base_sha256"), listed(F.concat("formatted", "discovered")).alias("spans"))
