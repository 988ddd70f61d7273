"""Allow and block verdicts for URLs: rules first, then a classifier of the words in host and path.

Host names often join words ("bestpills"). A unigram model splits them at the most likely word
boundaries; multinomial naive Bayes then scores the words of host and path. How common a word is
comes from the text of pages, where words stand apart, and is looked up in Spark for each name.
"""

from __future__ import annotations

import re
from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.common import map_batches, stored
from keyline.sources.tables import read_table

#: Invented addresses that stand for their kind; the words between separators are known words.
BLOCKED = """
casino-royal poker-online big-casino-win slots-jackpot bets-online sport-betting bet-now lucky-spin roulette-bonus win-money
buy-viagra online-pharmacy-discount diet-pills weight-loss-miracle cheap-meds pills-discount casino-bonus free-casino-chips
adult-video x-adult-tube xxx-tube sex-chat porn-hub-free hot-girls adult-dating nude-cams escort-service erotic-x
link-farm spam-links seo-spam ads-server click-track tracking-pixel pop-ads banner-ads ads-network
payday-loans quick-cash-loan fast-credit-now win-prize free-iphone-winner lottery-winner get-rich crypto-doubler
replica-watches fake-rolex cracked-software free-keygen warez-download torrent-crack malware-download phishing-login
""".split()
ALLOWED = """
city-news daily-news world-report science-journal open-library public-library university-press state-university
school-district history-museum art-gallery travel-guide mountain-hiking garden-tips home-cooking recipe-book family-recipes
python-docs software-docs developer-blog tech-blog web-forum support-forum help-center health-clinic city-hospital
weather-service football-club music-school film-review book-review online-shop bike-shop coffee-house hotel-guide
research-institute open-data map-service train-times local-paper parish-church animal-shelter nature-park law-office
bank-of-the-north farm-museum video-archive radio-station photo-album game-review chess-club online-course free-encyclopedia
""".split()
#: Parts of a host name that say nothing about its owner.
PLAIN = {"www", "m", "blog", "com", "org", "net", "example", "http", "https", "html", "php", "index"}
LONGEST_WORD = 24


class UrlModel:
    """Word costs for splitting names, and the log odds of each word for blocking."""

    def __init__(self, blocked: list[str], allowed: list[str], counts: dict[str, int]):
        seen = [[w for name in names for w in name.split("-")] for names in (blocked, allowed)]
        words = set(seen[0]) | set(seen[1])
        self.odds = {
            w: log((seen[0].count(w) + 1) / (len(seen[0]) + len(words))) - log((seen[1].count(w) + 1) / (len(seen[1]) + len(words)))
            for w in words
        }
        self.prior = log(len(blocked) / (len(blocked) + len(allowed))) - log(len(allowed) / (len(blocked) + len(allowed)))
        self.counts = {w: counts.get(w, 0) + 20 * (w in words) for w in words | set(counts) if len(w) > 2 or w in words}
        self.total = sum(self.counts.values())

    def split(self, name: str, others: dict[str, int] | None = None, size: int = 0) -> list[str]:
        """The most likely words of a name without separators.

        ``others`` counts further words within the name; ``size`` is the sum over all such words.
        """
        others, total = others or {}, log(self.total + size)
        unknown = total + 4  # for each letter of no known word
        best, back = [0.0], [0]
        for end in range(1, len(name) + 1):
            options = [(best[end - 1] + unknown, end - 1)]
            for a in range(max(0, end - LONGEST_WORD), end):
                if n := self.counts.get(name[a:end], 0) + others.get(name[a:end], 0):
                    options.append((best[a] + total - log(n), a))
            cost, a = min(options)
            best.append(cost)
            back.append(a)
        words, end = [], len(name)
        while end:
            words.append(name[back[end] : end])
            end = back[end]
        return words[::-1]

    def names(self, host: str, path: str) -> list[str]:
        """The names in host and path that hold a word with odds; no others can change a verdict."""
        found = re.findall(r"[^\W\d_]+", f"{host} {path}".lower())
        return [n for n in found if n not in PLAIN and any(w in n for w in self.odds)]


def url_parts(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    return (re.sub("[A-Z]+", lambda m: m[0].lower(), host), path) if found else ("", "")


def word_counts(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(word, n): on how many pages each word of 3 to 24 letters stands apart in the text.

    Host names within the text are no words, nor is what a page calls its own host.
    """
    text = F.lower(F.regexp_replace(html_col, r"(?is)<(script|style)\b.*?</\1|<!--.*?-->|<[^>]*>", " "))
    word = rf"""(?<![^\s("'«„“¿¡-])\p{{L}}{{3,{LONGEST_WORD}}}+(?=[-\s]|[,.;:!?)"'»“”]*+(?:\s|$))"""
    labels = F.split(F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"://([^/?#]*)", 1)), "[.]")
    words = pages.select(F.explode(F.array_except(F.regexp_extract_all(text, F.lit(word), F.lit(0)), labels)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def judge_urls(
    df: DataFrame, rules: dict[str, str], model: UrlModel, id_col: str = "page_id", url_col: str = "url", words: DataFrame | None = None
) -> DataFrame:
    """For each row: (<id_col>, host, path, rule, verdict).

    ``rules`` maps host and path (``example.org/ads/``) to ``allow`` or ``block``. A rule fits its host
    and all subdomains if the URL's path starts with the rule's; the longest that fits decides, else
    the model. A null URL or one without ``://`` has an empty host and path, and is allowed.
    ``words`` (word, n) counts any number of words for splitting names, besides those of the model.
    """
    by_host: dict[str, list[tuple[str, str, str]]] = {}
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        host, slash, path = rule.partition("/")
        by_host.setdefault(host, []).append((slash + path, rule, rules[rule]))
    sizes = sorted({host.count(".") + 1 for host in by_host})  # labels of a rule's host, which are the last ones of those it fits
    rows = df.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))

    def judge():
        def verdict(host: str, path: str) -> tuple[str | None, str | None]:
            labels = host.split(".")
            hosts = [".".join(labels[-n:]) for n in sizes if n <= len(labels)]
            fits = [(rule, what) for h in hosts for start, rule, what in by_host.get(h, ()) if path.startswith(start)]
            return max(fits, key=lambda f: len(f[0])) if fits else (None, None)

        def run(batch: dict) -> dict:
            parts = [url_parts(u) for u in batch["url"]]
            found = [verdict(*p) for p in parts]
            return {"id": batch["id"], "host": [p[0] for p in parts], "path": [p[1] for p in parts],
                    "rule": [f[0] for f in found], "verdict": [f[1] for f in found],
                    "names": [[] if f[1] else model.names(*p) for p, f in zip(parts, found, strict=True)]}

        return run

    id_type = rows.schema["id"].dataType.simpleString()
    judged = stored(map_batches(rows, judge, f"id {id_type}, host string, path string, rule string, verdict string, names array<string>"), "url-names")
    names = judged.filter(F.size("names") > 0).groupBy("host", "path").agg(F.first("names").alias("names"))
    names = names.select("host", "path", F.explode("names").alias("name"))
    scores = names.join(_name_odds(names.select("name").distinct(), model, words), "name").groupBy("host", "path").agg(F.sum("odds").alias("odds"))
    blocked = scores.filter(F.round(F.col("odds") + model.prior, 9) > 0).select("host", "path", F.lit("block").alias("blocked"))
    verdict = F.coalesce("verdict", "blocked", F.lit("allow")).alias("verdict")
    return judged.join(blocked, ["host", "path"], "left").select(F.col("id").alias(id_col), "host", "path", "rule", verdict)


def _name_odds(names: DataFrame, model: UrlModel, words: DataFrame | None) -> DataFrame:
    """(name, odds) of the distinct ``names`` whose most likely words have odds."""
    if words is None:
        size, known = 0, names.select("name", F.array().cast("array<struct<word: string, n: bigint>>").alias("known"))
    else:
        def cutter():
            def cut(batch: dict) -> dict:
                # the whole name comes first, so that names without a counted word stay
                parts = [(n, w) for n in batch["name"] for w in {n, *(n[a:b] for a in range(len(n)) for b in range(a + 3, min(a + LONGEST_WORD, len(n)) + 1))}]
                return {"name": [p[0] for p in parts], "word": [p[1] for p in parts]}

            return cut

        size = words.agg(F.sum("n")).first()[0] or 0
        found = map_batches(names, cutter, "name string, word string").join(words, "word", "left")
        known = found.groupBy("name").agg(F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n"))).alias("known"))

    def scorer():
        def score(batch: dict) -> dict:
            split = [model.split(name, {k["word"]: k["n"] for k in known}, size) for name, known in zip(batch["name"], batch["known"], strict=True)]
            odds = [[model.odds[w] for w in found if w in model.odds] for found in split]
            return {"name": batch["name"], "odds": [sum(o) if o else None for o in odds]}

        return score

    return map_batches(known, scorer, "name string, odds double").filter("odds is not null")


RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block each web page by its URL."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    return judge_urls(pages, RULES, UrlModel(BLOCKED, ALLOWED, {}), words=stored(word_counts(pages), "page-words"))
