"""Document fingerprints from spots: chains of content words that follow a common word.

Common words (articles, prepositions and the like) stand all over running text but hardly in menus or
lists. Each one anchors a signature made of the next content words. Where a text has few of them for its
length, as lists, code and other languages do, words chosen by a fixed hash are anchors too, so signatures
cover the whole text. A fingerprint is the set of a text's signatures; two fingerprints are as alike as
their sets' Jaccard similarity. Only built-in column functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.llm.common import id_and_text, stored

#: Common words of English, German, French and Spanish.
COMMON_WORDS = """
a an and are as at be by for from has have he in is it not of on or that the this to was were which with you
auf das dem den der des die ein eine er es für im ist mit nicht sich sie und von war wir zu
au avec ce dans de des du elle est et il la le les ne pas plus pour que qui sur un une
al como con del el en es la las lo los más no para por que se su una y
""".split()
CHAIN = 3
#: A text with fewer signatures than one for so many words gets further anchors, about one for as many.
SPACING = 20
MARK = "^"


def signatures(text: Column) -> Column:
    """The sorted distinct signatures of a text, as 32-bit hashes.

    The start of a text counts as a common word, so every text with a content word has a signature;
    chains at the end may be shorter. Null and empty texts, and those without content words, have none.
    """
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " "))
    return _bound(words, lambda words: _bound(_anchored(words), lambda anchored: F.array_sort(_covering(words, anchored))))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def _anchored(words: Column) -> Column:
    # common words go, and the content word after them is marked
    longest = max(map(len, COMMON_WORDS))
    common = rf"(?<= )(?:(?=[^ ]{{1,{longest}}} )(?:{'|'.join(sorted(set(COMMON_WORDS)))}) )++"
    marked = F.concat(F.lit(MARK), F.regexp_replace(F.concat(F.lit(" "), words, F.lit(" ")), common, MARK))
    marked = F.regexp_replace(marked, r"^\^ \^?", MARK)
    chains = F.regexp_extract_all(marked, F.lit(rf"\^(?=([^ ]+(?: [^ ]+){{0,{CHAIN - 1}}}))"), 1)
    return F.array_distinct(F.transform(chains, lambda chain: F.hash(F.translate(chain, MARK, ""))))


def _covering(words: Column, anchored: Column) -> Column:
    """The signatures, with those of words chosen by their hash where there are few for the text's length."""
    each = F.split(words, " ")
    runs = F.arrays_zip(each, *[F.slice(each, k + 1, F.size(each)) for k in range(1, CHAIN)])
    chosen = F.filter(runs, lambda run: F.pmod(F.hash(run["0"]), F.lit(SPACING)) == 0)
    hashed = F.transform(chosen, lambda run: F.hash(F.concat_ws(" ", *[run[str(k)] for k in range(CHAIN)])))
    sparse = F.size(anchored) * SPACING < F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) + 1
    return F.when(sparse & (words != ""), F.array_union(anchored, hashed)).otherwise(anchored)


def fingerprint(signatures: Column) -> Column:
    """The signatures as one string: eight hexadecimal digits each."""
    return F.array_join(F.transform(signatures, lambda s: F.substring(F.hex(s.cast("long") + F.lit(1 << 32)), -8, 8)), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets of signatures; 1 for two empty sets."""
    common = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(common / (F.size(a) + F.size(b) - common))


def similar_fingerprints(df: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Which texts have fingerprints with a likeness of at least ``threshold``.

    Returns (members, pairs). Texts with equal fingerprints form a class, named by its smallest id:
    ``members`` has (<id_col>, class), ``pairs`` has (a, b, likeness) for classes a < b that are alike.
    Texts without signatures are in no class.

    Sets are partitioned by size, so that a set meets only those of its own partition and the next
    larger one. Of each set only the rarest signatures are looked up: two sets that are alike share
    one of them. Pairs too different in size are dropped before their sets are compared.
    """
    sets = id_and_text(df, id_col, text_col).select("id", signatures(F.col("text")).alias("signatures"))
    sets = stored(sets.filter(F.size("signatures") > 0), "signatures")
    classes = sets.groupBy("signatures").agg(F.min("id").alias("class")).withColumn("n", F.size("signatures"))
    classes = stored(classes, "signature-classes")
    members = sets.join(classes, "signatures").select(F.col("id").alias(id_col), "class")

    each = classes.select("class", "n", F.explode("signatures").alias("signature"))
    rarity = each.groupBy("signature").agg(F.count(F.lit(1)).alias("texts"))
    order = Window.partitionBy("class").orderBy("texts", "signature")
    first = each.join(rarity.filter("texts > 1"), "signature").withColumn("place", F.row_number().over(order))
    # signatures found nowhere else come first in the order, and match nothing
    alone = F.col("n") - F.count(F.lit(1)).over(Window.partitionBy("class"))
    first = first.withColumn("place", F.col("place") + alone).filter(F.col("place") <= F.col("n") - F.ceil(F.col("n") * threshold) + 1)
    first = first.withColumn("part", F.floor(F.log(F.col("n").cast("double")) / -log(threshold)).cast("int"))
    larger = first.select("signature", "part", F.col("class").alias("b"), F.col("n").alias("n_b"))
    smaller = first.select("signature", F.explode(F.array("part", F.col("part") + 1)).alias("part"), F.col("class").alias("a"), F.col("n").alias("n_a"))
    ordered = (F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("a") < F.col("b")))
    near = smaller.join(larger, ["signature", "part"]).filter(ordered & (F.col("n_a") >= F.col("n_b") * threshold)).select("a", "b").distinct()
    of_a, of_b = (classes.select(F.col("class").alias(c), F.col("signatures").alias(f"of_{c}")) for c in "ab")
    pairs = near.join(of_a, "a").join(of_b, "b").withColumn("likeness", likeness(F.col("of_a"), F.col("of_b")))
    pairs = pairs.filter(F.col("likeness") >= threshold)
    return members, pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "likeness")
