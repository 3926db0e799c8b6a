"""The stages from raw documents to packed sequences, by their result."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from quotelake.tables import read_table


def _shingles(text: str) -> set:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_sequences_hold_whole_documents_that_differ(spark, tables):
    folder = tables("sf0.001")
    texts = {row.doc_id: row.text for row in read_table(spark, folder, "documents").collect()}
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    kept = {doc_id: texts[doc_id] for doc_id in pieces.doc_id.unique()}
    assert len(kept) > len(texts) / 3

    placed = pieces.sort_values(["sequence_id", "offset"])
    filled = placed.groupby("sequence_id").length
    assert (filled.sum() <= 2048).all()
    assert (filled.cumsum() == placed.offset + placed.length).all()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for (doc_id, _), copies in pieces.groupby(["doc_id", "piece"]):
        assert copies.ids.nunique() == 1 and len(copies) <= 3, doc_id
    for doc_id, own in pieces.drop_duplicates(["doc_id", "piece"]).sort_values("piece").groupby("doc_id"):
        ids = [*tokenizer.encode(kept[doc_id], add_special_tokens=False).ids, 0]
        assert b"".join(own.ids) == np.array(ids, "<u4").tobytes()

    sets = [_shingles(text) for text in kept.values()]
    alike = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if len(a & b) >= 0.8 * len(a | b)]
    assert not alike
