"""Text operators against brute force, exact round trips and known answers.

All texts are made up for the tests: random words, broken characters, and invented contact data.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from odd_texts import ODD
from keyline.llm import exact_dedup, html_text, language, packing, personal_data, shingle_join, spot_signatures, toxicity, url_filter, word_bpe
from keyline.llm.components import connected_components


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_texts(seed: int, n: int) -> list[str]:
    """Invented word sequences, many of them edited copies of others."""
    rng = random.Random(seed)
    texts: list[str] = []
    while len(texts) < n:
        words = [rng.choice("alpha beta gamma delta the of Epsilon zeta eta theta iota".split()) + str(rng.randrange(60)) for _ in range(rng.randrange(0, 60))]
        if texts and rng.random() < 0.6:
            words = rng.choice(texts).split()
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words)) if words else 0 : 1] = ["changed"]
        texts.append(" ".join(words))
    return texts


def groups_by_brute_force(sets: dict[int, set], threshold: float) -> dict[int, int]:
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) * 100 >= threshold * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.length(text).cast("string")])
def test_exact_duplicates(spark, odd_docs, no_docs, digest):
    """Also with a digest that many different texts share."""
    rows = [(1, "a  b"), (2, "a\tb"), (3, "b a"), (4, None), (5, ""), (6, "a b"), (7, " a b")]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), digest=digest).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found} == {
        1: (1, 3, True), 2: (1, 3, False), 3: (3, 1, True), 4: (4, 2, True), 5: (4, 2, False), 6: (1, 3, False), 7: (7, 1, True)
    }
    assert exact_dedup.exact_duplicates(odd_docs, digest=digest).count() == odd_docs.count()
    assert exact_dedup.exact_duplicates(no_docs, digest=digest).count() == 0


def test_shingle_groups_match_brute_force(spark):
    texts = dict(enumerate(random_texts(1, 150)))
    found = shingle_join.near_duplicate_groups(spark.createDataFrame([*texts.items()], "doc_id long, text string"), width=2, threshold=70, bits=12)
    sets = {}
    for i, text in texts.items():
        words = text.lower().split()
        sets[i] = {tuple(words[k : k + 2]) for k in range(max(1, len(words) - 1))} if words else set()
    rows = {r["doc_id"]: r for r in found.collect()}
    assert {i: r["n_shingles"] for i, r in rows.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r["component_id"] for i, r in rows.items()} == groups_by_brute_force(sets, 70)


def test_texts_around_a_shared_passage_match_brute_force(spark):
    """Each text has a few words of its own after the passage: too many to link with most others, or few enough."""
    rng = random.Random(9)
    texts = [" ".join([*(f"w{i}" for i in range(rng.choice([23, 23, 30]))), *(f"own{k}x{i}" for i in range(rng.choice([0, 1, 2, 2, 3, 5])))]) for k in range(150)]
    found = shingle_join.near_duplicate_groups(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), width=4, threshold=85)
    sets = {i: {tuple(w[k : k + 4]) for k in range(len(w) - 3)} for i, w in enumerate(t.split() for t in texts)}
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == groups_by_brute_force(sets, 85)


def test_shingle_groups_of_odd_texts(odd_docs, no_docs):
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.near_duplicate_groups(odd_docs).collect()}
    assert len(rows) == odd_docs.count()
    assert [rows[i] for i in (0, 1, 2, 4, 100)] == [(0, 0), (0, 1), (0, 2), (1, 4), (1, 4)]
    assert shingle_join.near_duplicate_groups(no_docs).count() == 0


def test_words_are_hashed_alike_wherever_they_stand():
    long_text = "x" * 3_000_000 + " one two " + "three " * 700_000
    (whole,) = shingle_join.shingle_sets([long_text], 3)
    parts = shingle_join.shingle_sets(["x" * 3_000_000 + " ONE two", "one two three", "two three three", "three three three"], 3)
    assert set(whole) == set(np.concatenate(parts))


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (95, 100), (7, 7)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["group"] for r in rows} == {**dict.fromkeys(range(41), 0), 90: 90, 95: 90, 100: 90}
    assert len(rows) == 44


def test_similar_fingerprints_match_brute_force(spark):
    docs = spark.createDataFrame([*enumerate(random_texts(2, 120))], "doc_id long, text string")
    members, pairs = spot_signatures.similar_fingerprints(docs, 0.7)
    sets = {r["doc_id"]: set(r["s"]) for r in docs.select("doc_id", spot_signatures.signatures(F.col("text")).alias("s")).collect()}
    classes = {r["doc_id"]: r["class"] for r in members.collect()}
    first: dict[frozenset, int] = {}
    assert classes == {i: first.setdefault(frozenset(s), i) for i, s in sorted(sets.items()) if s}
    named = sorted(set(classes.values()))
    expected = {(a, b) for a, b in itertools.combinations(named, 2) if len(sets[a] & sets[b]) >= 0.7 * len(sets[a] | sets[b])}
    assert {(r["a"], r["b"]) for r in pairs.collect()} == expected


def test_signatures_are_chains_after_common_words(spark, odd_docs):
    def hashed(*chains):
        return sorted(spark.range(1).select(F.array(*(F.hash(F.lit(c)) for c in chains))).first()[0])

    row = spark.createDataFrame([("Cats: sit on the red mat in houses",)], "t string").select(spot_signatures.signatures(F.col("t"))).first()
    assert row[0] == hashed("cats sit red", "red mat houses", "houses")
    sizes = {r[0]: r[1] for r in odd_docs.select("doc_id", F.size(spot_signatures.signatures(F.col("text")))).collect()}
    assert [sizes[i] for i in (0, 1, 2, 5)] == [0, 0, 0, 0]


def test_texts_without_common_words_are_covered(spark):
    """A change far from the start shows; two copies stay equal, and a small edit keeps them alike."""
    words = [f"item{i * 7919 % 1000}" for i in range(600)]
    texts = [" ".join(words), " ".join(words[:100] + [f"other{i}" for i in range(500)]), " ".join([*words[:300], "new", *words[300:]])]
    a, b, c = (r[0] for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(spot_signatures.signatures(F.col("t"))).collect())
    assert len(a) > 15 and len({*a} & {*b}) < 0.4 * len({*a} | {*b}) and len({*a} & {*c}) > 0.8 * len({*a} | {*c})


@pytest.mark.parametrize(("file", "kind"), [("word_bpe_49k.json", word_bpe.WordBpe), ("byte_bpe_50k.json", packing.ByteBpe)])
def test_encoders_match_the_tokenizers_library(file, kind):
    with open(tokenizer_file(file), encoding="utf-8") as f:
        text = f.read()
    library, own, rng = Tokenizer.from_str(text), kind(text), random.Random(3)
    texts = [t or "" for t in ODD] + ["".join(rng.choices(" \n\t a'sStΣé1<|>́\x1c　.,-", k=rng.randrange(1, 30))) for _ in range(3000)]
    for t in texts:
        expected = library.encode(t, add_special_tokens=False).ids
        ids = own.encode(t)
        assert np.frombuffer(ids, np.uint32).tolist() == expected, ascii(t[:80])
        if kind is word_bpe.WordBpe:
            assert own.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_document_encodings(odd_docs, no_docs):
    rows = word_bpe.encode_documents(odd_docs, tokenizer_file("word_bpe_49k.json")).collect()
    assert {r["doc_id"]: (bytes(r["ids"]), r["decoded"]) for r in rows}[0] == (b"", "")
    assert len(rows) == odd_docs.count()
    assert word_bpe.encoding_digests(no_docs, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_packing_keeps_every_token_once(odd_docs, no_docs):
    file = tokenizer_file("byte_bpe_50k.json")
    packed = packing.pack_documents(odd_docs, file, 64).collect()
    pieces = {(r["doc_id"], r["piece"]): r for r in packing.token_pieces(odd_docs, file, 64).collect()}
    assert len(packed) == len(pieces)
    assert all(r["ids_crc32"] == zlib.crc32(pieces[r["doc_id"], r["piece"]]["ids"]) for r in packed)
    by_sequence: dict[int, list] = {}
    for r in packed:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == [0, *itertools.accumulate(n for _, n in places)][:-1]
        assert sum(n for _, n in places) <= 64
    library = Tokenizer.from_file(file)
    for i, text in enumerate(ODD):
        ids = b"".join(bytes(pieces[k]["ids"]) for k in sorted(k for k in pieces if k[0] == i))
        assert np.frombuffer(ids, np.uint32).tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 2]
    assert packing.pack_documents(no_docs, file).count() == 0


def test_packing_leaves_little_room():
    rng = random.Random(5)
    counts = {n: rng.randrange(200) for n in range(1, 1025)}
    placed = packing.plan_sequences(counts, 1024)
    sequences = {s + i for _, first, last, s, _ in placed for i in range(last - first + 1)}
    assert len(sequences) <= 1.01 * sum(n * k for n, k in counts.items()) / 1024


def test_language_is_learned_and_odd_texts_are_unknown(spark, odd_docs, no_docs):
    lines = {"en": "the house and the garden with that", "de": "das haus und der garten mit nicht", "fr": "la maison et le jardin avec que"}
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(lines[k].split(), k=12)), k) for i, k in enumerate(itertools.islice(itertools.cycle(lines), 300))]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(df.filter("doc_id < 200"))
    found = language.identify_language(df.filter("doc_id >= 200"), model).join(df, "doc_id")
    assert found.filter("lang_pred = lang").count() >= 98
    odd = {r["doc_id"]: r["lang_pred"] for r in language.identify_language(odd_docs, model).collect()}
    assert [odd[i] for i in (0, 1, 2, 3)] == ["und"] * 4 and odd[4] in lines
    nothing = language.train_language_model(df.filter("false"))
    assert {r["lang_pred"] for r in language.identify_language(df, nothing).collect()} == {"und"}
    assert language.identify_language(no_docs, model).count() == 0


def test_toxicity_is_learned(spark, odd_docs, no_docs):
    """The insults are invented words."""
    rng = random.Random(6)
    plain = "river stone cloud window bread table winter".split()
    rows = []
    for i in range(400):
        words = rng.choices(plain, k=rng.randrange(5, 80))
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(["grobnik", "grobnikel", "vlurdish"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(df, df.filter("doc_id < 300").drop("text"))
    scores = toxicity.score_toxicity(df.filter("doc_id >= 300"), model).join(df, "doc_id").collect()
    assert sum((r["score"] >= toxicity.THRESHOLD) == bool(r["toxic"]) for r in scores) >= 97
    odd = toxicity.score_toxicity(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in odd)
    one_label = toxicity.train_toxicity_model(df, df.filter("toxic = 0").drop("text"))
    assert toxicity.score_toxicity(df, one_label).filter("score > 0.01").count() == 0
    assert toxicity.score_toxicity(no_docs, model).count() == 0


def test_main_text_of_pages(spark):
    menu = "<nav><ul><li><a href='/'>Home</a><li><a href='/x'>More of it</a></ul></nav>"
    page = (
        f"<html><head><title>T</title><style>p{{}}</style><script>var a='</p>';</script></head><body>{menu}<div class='cookie-notice'>We use cookies here.</div>"
        "<article><h1>A &amp; B</h1><p>First\n  part <b>bold<br>next<p>Second &eacute;</p><div class='comments'><p>I disagree with this.</p></div></article>"
        "<aside>Read this as well</aside><form>Your name</form><footer>&copy; us</footer></body></html>"
    )
    bare = f"<body>{menu}<p>{'Long plain text. ' * 20}</p><p>{'And another one. ' * 20}</p><div class=ad>Buy now</div>"
    rows = [(1, page), (2, bare), (3, None), (4, ""), (5, "<"), (6, "<div>" * 5000 + "x")]
    found = {r["page_id"]: r["text"] for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id int, html string")).collect()}
    assert found[1] == "A & B\nFirst part bold next\nSecond é"
    assert found[2] == ("Long plain text. " * 20).strip() + "\n" + ("And another one. " * 20).strip()
    assert found[3] == found[4] == "" and len(found) == 6


def test_a_menu_ends_at_its_closing_tag_whatever_it_leaves_open():
    texts, features = html_text.page_blocks("<nav>" + "<div>Entry" * 300 + "</nav></ul><article><p>Text</article>")
    assert texts[-1] == "Text" and features[-1, :2].tolist() == [2, 0]
    assert features[:-1, 1].all()


def test_articles_in_marked_containers_and_lists_of_links(spark, no_docs):
    """Words and links decide within an article; names decide only by what they mean."""
    article = "<article><h1>Title</h1><p>" + "Some words of the story. " * 12 + "</p>{}</article>"
    story = "Title\n" + ("Some words of the story. " * 12).strip()
    links = "<ul>" + "".join(f"<li><a href='/{i}'>Another story {i}</a>" for i in range(4)) + "</ul>"
    section = "<section class='notice-of-meeting share-prices'><p>The meeting is on Monday, in the hall.</p></section>"
    pages = {
        "<form>" + article.format("") + "<p>Your name</p></form>": story,
        "<div class='has-sidebar'>" + article.format("") + "<div class='sidebar'>Popular today</div></div>": story,
        article.format(section): story + "\nThe meeting is on Monday, in the hall.",
        article.format(links): story,
        article.format("<p><a href='/a'>The whole report</a></p><p>" + "More of the story here. " * 9 + "</p>"): story + "\nThe whole report\n" + ("More of the story here. " * 9).strip(),
        "<p>News you can use</p><nav><a href='/'>Home</a></nav>" + article.format(""): story,
        "<button>Menu<svg><path>" + article.format(""): story,
        article.format("") + "<article class='comment'><p>I disagree.</p></article>": story,
        "<div class='relatedPosts'><article><p>Read this too</p></article></div>" + article.format(""): story,
    }
    df = spark.createDataFrame([*enumerate(pages)], "page_id int, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_main_text(df).collect()}
    assert found == dict(enumerate(pages.values()))
    assert html_text.extract_main_text(no_docs.withColumnRenamed("text", "html"), "doc_id").count() == 0


def test_url_rules_and_split_names(spark):
    model = url_filter.UrlModel(url_filter.BLOCKED, url_filter.ALLOWED, {})
    assert model.split("freecasinochips") == ["free", "casino", "chips"]
    urls = {
        "http://A.b.Example.com/en/1?x": ("a.b.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "https://notexample.com/fr/": ("notexample.com", "/fr/", "com/", "allow"),
        "http://x.net/es/#a": ("x.net", "/es/", "net/es/", "block"),
        "http://bestcasinobonus.org/a": ("bestcasinobonus.org", "/a", None, "block"),
        "http://citylibrary.org?q": ("citylibrary.org", "", None, "allow"),
        f"http://{'x.' * 30}www.example.com/en/": ("x." * 30 + "www.example.com", "/en/", "www.example.com/en/", "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([*enumerate(urls)], "page_id int, url string")
    found = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(df, url_filter.RULES, model).collect()}
    assert found == dict(enumerate(urls.values()))


def test_joined_names_are_split_on_any_number_of_hosts(spark):
    """The shop and its pages are invented."""
    text = "<p>Cheap tickets, cheap pills. See cheappills.example.org for well-known pills</p><script>hidden()</script>"
    hosts = ["cheappills.example.org", "www.cheappills.example.org", "m.cheappills.example.org", "cheaptickets.example.org"]
    rows = [(i, f"http://{h}/{i}", f"<title>Cheappills</title><a href='http://{h}'>{text}</a>") for i, h in enumerate(hosts[:3])]
    pages = spark.createDataFrame([*rows, (3, f"http://{hosts[3]}/", text)], "page_id int, url string, html string")
    words = url_filter.word_counts(pages)
    assert {r["word"]: r["n"] for r in words.collect()} == dict.fromkeys(["cheap", "tickets", "pills", "see", "for", "well", "known"], 4)
    model = url_filter.UrlModel(url_filter.BLOCKED, url_filter.ALLOWED, {})
    for some in (pages.filter("page_id = 0"), pages):
        found = url_filter.judge_urls(some, {}, model, words=words).filter("page_id < 3").collect()
        assert found and {r["verdict"] for r in found} == {"block"}


def test_personal_data_is_found_and_masked(spark, no_docs):
    """All addresses and numbers are invented."""
    rows = [(i, f"Customer number: 10.0.{i}.7 or x{i}@mail.example, thanks") for i in range(20)]
    rows += [(50, "customer number: QX77120045 and 12 apples"), (51, "a@b@c.de +1 (555) 010-9999; 4111 1111 1111 1111"), (52, None), (53, ""), (53, "")]
    rows += [(54, "1.2.3.4.5.6.7.8 1.2.3.999 4111111111111112"), (55, "a" * 200_000 + "1" * 200_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(df).collect()}
    assert [tuple(s) for s in found[50]["discovered"]] == [(17, 4, 27)]
    assert [tuple(s) for s in found[51]["formatted"]] == [(2, 0, 8), (9, 3, 26), (28, 2, 47)]
    assert [tuple(s) for s in found[54]["formatted"]] == [(0, 1, 7), (8, 1, 15)]
    assert not found[52]["formatted"] and not found[55]["formatted"]
    masked = personal_data.mask_personal_data(df).collect()
    texts = {r["doc_id"]: r["text"] for r in masked}
    assert len(masked) == len(rows) and texts[52] is None
    assert texts[50] == "customer number: [ID] and 12 apples"
    assert texts[3] == "Customer number: [IP] or [EMAIL], thanks"
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    """All addresses and numbers are invented."""
    rows = [
        (1, "4111 1111 1111 1111; +1 (555) 010-9999; 10.0.0.1; 10.0.0.2; a@b.example", [1, 2, 1, 1]),
        (2, "a@b.example c@d.example e@f.example", [3, 0, 0, 0]),
        (3, "call +1 (555) 010-9999", [0, 0, 0, 1]),
        (4, "10.0.0.1", [0, 1, 0, 0]),
        (5, None, [0, 0, 0, 0]),
    ]
    spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in personal_data.document_personal_data(spark, str(tmp_path)).collect()}
    assert {i: [r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]] for i, r in found.items()} == {i: n for i, _, n in rows}
    assert found[4]["spans"] == "ip:0:8" and found[4]["base_sha256"] == hashlib.sha256(b"ip:0:8").hexdigest()


def test_discovered_identifiers_lead_to_more(spark):
    """All addresses, numbers and keys are invented."""
    numbers = [f"{100 + i}-45-{6000 + i}" for i in range(6)]
    rows = [f"contact: user{i}@mail.example" for i in range(12)]
    rows += [f"contact: {n}" for n in numbers[:3]]
    rows += [f"insured as {n}" for n in numbers[:4]]  # the first three are known from "contact"
    rows += [f"file of {n}" for n in (*numbers[:3], numbers[5])]
    rows += [f'token = "{i}f3a9{"c0ffee12" * 4}"' for i in range(4)]
    rows += ["weighs 1234567"]
    df = spark.createDataFrame([*enumerate(rows)], "doc_id long, text string")
    masked = [r["text"] for r in personal_data.mask_personal_data(df).orderBy("doc_id").collect()]
    assert masked == ["contact: [EMAIL]"] * 12 + ["contact: [ID]"] * 3 + ["insured as [ID]"] * 4 + ["file of [ID]"] * 4 + ['token = "[ID]"'] * 4 + rows[-1:]
    assert personal_data.other_identifiers("key " + "0f" * 64, []) == [(4, 132)]
    beside = "7712004/10.0.0.1"
    assert personal_data.other_identifiers(beside, personal_data.formatted_spans(beside)) == [(0, 7)]


def test_slices_of_shingles_bound_what_two_sets_share(spark):
    numbers = np.random.default_rng(5)
    common = numbers.integers(-(1 << 63), 1 << 63, 900)
    rows, shared = [], []
    for extra_a, extra_b in ((0, 0), (100, 200), (5000, 5000), (0, 9000)):
        a, b = (np.unique(np.append(common, numbers.integers(-(1 << 63), 1 << 63, n))) for n in (extra_a, extra_b))
        rows.append((len(rows), shingle_join.slice_sizes(a).tolist(), shingle_join.slice_sizes(b).tolist()))
        shared.append((len(np.intersect1d(a, b)), min(len(a), len(b))))
    df = spark.createDataFrame(rows, "i int, a array<int>, b array<int>")
    bounds = [r.most for r in df.select("i", shingle_join.most_common(df["a"], df["b"]).alias("most")).orderBy("i").collect()]
    assert all(least <= bound <= most for bound, (least, most) in zip(bounds, shared, strict=True))
    assert bounds[2] < 0.92 * 5900  # long texts with little in common are told apart
