import hashlib
import os
import random
import struct

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflife.llm import queries
from shelflife.llm.tokenization import DEFAULT_MODEL, PieceModel, decode, encode
from tests.comparing import index_by_key, values
from tests.llm.corpora import documents, prose

EDGE_CASE_TEXTS = [
    "",
    "a\u2581b \u2581",
    "\u2581first",
    "<s> </s> <unk> <0x41>",
    "\x00\t\r\n\ufffd\u00a0\u3000",
    "日本語のテキスト𝄞🙂 ẞ",
    "ab" * 30_000,
    prose(200_000, 1),
    *(" " * count for count in range(1, 70)),
    *(f"x{' ' * count}the" for count in range(1, 70)),
]


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(
        model_file=path, add_bos=True, add_eos=True
    )


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def encoder(model):
    return model.encoder()


@settings(deadline=None, max_examples=500)
@given(st.text(" aeinthrs=-.é\n𝄞", min_size=1, max_size=60))
def test_encoder_matches_sentencepiece_bpe(library, encoder, text):
    assert list(encoder.encode([f" {text}"])) == [library.encode(text)[1:-1]]


def test_randomly_concatenated_pieces_match_sentencepiece(library, model, encoder):
    rng, pieces = random.Random(1), list(model.ids)
    texts = sorted("".join(rng.choices(pieces, k=4)) for _ in range(10_000))
    expected = [ids[1:-1] for ids in library.encode(texts)]
    assert list(encoder.encode(f" {text}" for text in texts)) == expected


def test_edge_case_texts_match_sentencepiece(spark, library, model):
    encoded_df = encode(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), model, with_decoded=True
    )
    expected = [
        (len(ids), ids, library.decode(ids)) for ids in library.encode(EDGE_CASE_TEXTS)
    ]
    assert index_by_key(encoded_df, "doc_id", "n_tokens", "ids", "decoded") == dict(
        enumerate(expected)
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library, model):
    rng = random.Random(2)
    candidate_ids = [
        0,
        1,
        2,
        35,
        259,
        264,
        28705,
        *range(160, 250, 3),
        *range(1000, 1010),
    ]
    id_sequences = [
        rng.choices(candidate_ids, k=rng.randint(1, 6)) for _ in range(2000)
    ]
    rows = [*enumerate(id_sequences), (-1, None), (-2, []), (-3, [None, 264])]
    decoded_df = decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), model
    )
    expected = dict(enumerate(library.decode(id_sequences))) | {-1: "", -2: "", -3: "a"}
    assert index_by_key(decoded_df, "doc_id", "text") == expected


def test_handles_null_empty_and_duplicate_rows(spark, model):
    encoded_df = encode(
        documents(spark, [(1, None), (2, "a"), (2, "a"), (None, "")]), model
    )
    expected = [(1, [1, 2]), (2, [1, 264, 2]), (2, [1, 264, 2]), (None, [1, 2])]
    assert values(encoded_df, "doc_id", "ids") == expected
    assert decode(encode(documents(spark, []), model), model).isEmpty()


def test_sample_corpus_digests_match_sentencepiece(spark, library, sample_folder):
    def compute_expected(text: str) -> tuple:
        ids = library.encode(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    docs = values(queries.read_table(spark, sample_folder), "doc_id", "text")
    digests_df = queries.token_digests(spark, sample_folder)
    assert values(digests_df) == [
        (doc_id, *compute_expected(text)) for doc_id, text in docs
    ]
