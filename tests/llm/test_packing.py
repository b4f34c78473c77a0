"""Token pieces against the tokenizer's own library, and packing against exact conditions."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from carbonfold.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ENCODER = packing.encoder(FILE)
TOKENIZER = Tokenizer.from_file(FILE)

# Made-up texts: blanks of all kinds, long runs, scripts, and the spelling of a special token.
ODD = ["", " ", "\n\n  a", "a\t b  c\r\n", "x" * 5000, "été 日本語 ١٢٣ ½²", "see <|endoftext|> end, it's we'LL <|endoftext", "a\x1c b\x85c"]


@pytest.mark.parametrize("text", ODD)
def test_ids_equal_those_of_the_tokenizer_library(text):
    assert ENCODER.encode(text, allowed_special="all") == TOKENIZER.encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.text())
def test_ids_of_any_text(text):
    assert ENCODER.encode_ordinary(text) == TOKENIZER.encode(text, add_special_tokens=False).ids


@given(st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_fills_bins_without_gaps(lengths):
    lengths = np.array(lengths, np.int64)
    place, offset, fills = packing.best_fit(lengths, 20)
    for own in range(len(fills)):
        inside = sorted((o, n) for p, o, n in zip(place, offset, lengths) if p == own)
        at = 0
        for o, n in inside:
            assert o == at
            at += n
        assert at == fills[own] <= 20
    assert sum(2 * f <= 20 for f in fills) <= 1


def test_only_the_first_piece_is_shorter():
    assert packing.piece_starts(5, 10) == [0]
    assert packing.piece_starts(10, 10) == [0]
    assert packing.piece_starts(25, 10) == [0, 5, 15]
    assert packing.piece_starts(20, 10) == [0, 10]


def packed(spark, rows, parts=3):
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id int").repartition(parts)
    return packing.pack(packing.token_pieces(docs, FILE, capacity=16), capacity=16).toPandas()


def test_packed_pieces_restore_every_document(spark):
    """NULL, empty, long and repeated texts; a column of the input that clashes with one of the result."""
    texts = [None, "", "one two three", "one two three", "word " * 50, *("ab " * n for n in range(40))]
    out = packed(spark, [(i, t, 0) for i, t in enumerate(texts)])
    for i, text in enumerate(texts):
        ids = [*ENCODER.encode_ordinary(text or ""), packing.END_ID]
        own = out[out.doc_id == i].sort_values("piece")
        assert own["start"].tolist() == packing.piece_starts(len(ids), 16)
        for r in own.itertuples():
            data = np.array(ids[r.start : r.start + r.length], "<u4")
            assert len(data) == r.length and zlib.crc32(data.tobytes()) == r.ids_crc32
    for _, own in out.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]]
        assert own["length"].sum() <= 16


def test_sequences_of_the_pipeline_hold_the_ids_of_their_documents(spark):
    texts = {i: f"document {i} " + "some words " * (i * 40) for i in range(30)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    out = corpus_pipeline.pack_sequences(spark, docs, "").toPandas()
    read = {}
    for _, own in out.sort_values("offset").groupby("sequence_id"):
        sequence = np.concatenate(own["ids"].tolist())
        assert len(sequence) <= packing.CAPACITY
        for r in own.itertuples():
            read[r.doc_id, r.piece] = sequence[r.offset : r.offset + r.length].tolist()
    for i, text in texts.items():
        ids = [x for key in sorted(read) if key[0] == i for x in read[key]]
        assert ids == [*ENCODER.encode_ordinary(text), packing.END_ID]


def test_underfull_bins_of_many_partitions_are_merged(spark):
    out = packed(spark, [(i, "a b c", 0) for i in range(40)], parts=40)
    assert out["sequence_id"].nunique() <= -(-out["length"].sum() // 16) + 2


def test_empty_table(spark):
    assert len(packed(spark, [])) == 0
