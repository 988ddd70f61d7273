"""Sentence pieces against the sentencepiece library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from odd_texts import ODD
from keyline.llm import sentence_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def model(rule: str | None) -> bytes:
    """The vocabulary as it is, or with one of the library's compiled character maps and single spaces."""
    with open(FILE, "rb") as f:
        plain = f.read()
    return plain + SentencePieceNormalizer(rule_name=rule).serialized_model_proto() if rule else plain


@pytest.mark.parametrize("rule", [None, "nmt_nfkc", "nfkc_cf"])
def test_ids_texts_and_spans_match_the_library(rule):
    own, library, rng = sentence_pieces.SentencePieces(model(rule)), SentencePieceProcessor(model_proto=model(rule)), random.Random(3)
    texts = [t or "" for t in ODD] + ["".join(rng.choices(" \n\t\0 a'sStΣé1<|>▁ﬁ①梦が゙́\x1c　.,-", k=rng.randrange(1, 30))) for _ in range(3000)]
    for text in texts:
        ids, spans = own.encode(text)
        expected = library.encode(text)
        assert ids.tolist() == expected, ascii(text[:80])
        assert own.decode(ids) == library.decode(expected)
        edges = [x for span in library.encode(text.encode(), return_type="offset_mapping")["offsets"] for x in span]
        # the space put first begins where the text does, or after what a character map drops there
        assert spans.ravel()[1:].tolist() == edges[1:], ascii(text[:80])


def test_decoding_broken_bytes_and_special_ids():
    own, library, rng = sentence_pieces.SentencePieces(model(None)), SentencePieceProcessor(model_file=FILE), random.Random(4)
    for _ in range(2000):
        ids = rng.choices([0, 1, 2, *range(3, 400)], k=rng.randrange(1, 8))
        assert own.decode(np.array(ids)) == library.decode(ids), ids


def test_pieces_of_odd_documents(odd_docs, no_docs):
    rows = {r["doc_id"]: r for r in sentence_pieces.encode_pieces(odd_docs, FILE).collect()}
    assert len(rows) == odd_docs.count()
    assert rows[0]["ids"] == rows[1]["ids"] == [] and rows[0]["decoded"] == ""
    for i, text in enumerate(ODD):
        source = (text or "").encode()
        assert rows[i]["decoded"] == (text or "")
        assert b"".join(source[a:b] for a, b in zip(rows[i]["starts"], rows[i]["ends"], strict=True)) == source
    digests = {r["doc_id"]: r["n_tokens"] for r in sentence_pieces.piece_digests(odd_docs, FILE).collect()}
    assert digests == {i: len(r["ids"]) for i, r in rows.items()}
    assert sentence_pieces.piece_digests(no_docs, FILE).count() == 0
