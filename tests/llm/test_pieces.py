import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from mailclock.llm.pieces import (
    WordCache,
    PieceModel,
    encode_documents,
    encode_text,
    decode_ids,
)
from tests.llm.corpus import (
    make_corpus,
    generate_text,
    tokenizer_file,
    with_extra_columns,
)
from tests.support import rows

FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "\n",
    "\r",
    "a",
    "aa",
    "the",
    "ing",
    "=",
    "-",
    ".",
    "<s>",
    "<0x41>",
    "é",
    "語",
    "\0",
    "𓀀",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(tokenizer_file("piece_bpe_32k.model"))


@settings(deadline=None, max_examples=200)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None, max_examples=300)
@given(
    sequences=st.lists(
        st.lists(st.integers(0, 270) | st.integers(0, 31_999) | st.just(28_705)),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(model, library, sequences):
    decoded = model.decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in sequences]


def test_tied_and_overlapping_pairs_merge_left_to_right(model, library):
    texts = [
        unit * count + "x"
        for unit in (" ", "a", "=", "ab", "the")
        for count in (*range(40), 254, 255, 256, 700)
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encode_matches_sentencepiece_across_blocks_and_full_vocabulary(model, library):
    texts = [
        library.decode([token_id, token_id // 2]) for token_id in range(259, 32_000)
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_word_cache_respects_size_limit_and_preserves_token_ids(
    model, library, monkeypatch
):
    monkeypatch.setattr("mailclock.llm.pieces.KNOWN_WORD_BYTES", 300)
    cache = WordCache()
    for texts in (
        [""],
        [generate_text(20, 1)],
        [generate_text(500, 2), generate_text(20, 1)],
        [generate_text(500, 2)],
        [generate_text(20, 1), ""],
    ):
        assert model.encode(pa.array(texts), cache).to_pylist() == library.encode(texts)
    assert 250 < len(b"".join(cache.words.to_pylist())) <= 300


def test_decode_rejects_invalid_token_ids(model):
    for ids in ([32_000], [-1], [None]):
        with pytest.raises(ValueError):
            model.decode(pa.array([ids], pa.list_(pa.int32())))


def test_edge_case_rows_round_trip(spark, model, library):
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        generate_text(400_000, 1),
        generate_text(20_000, 2).replace(" ", ""),
        " " * 100_000,
    ]
    documents = with_extra_columns(
        make_corpus(spark, [(None, text) for text in texts]), "ids", "other"
    )
    actual = (
        encode_documents(documents, model)
        .withColumn("decoded", decode_ids("ids", model))
        .collect()
    )
    assert [row.ids for row in actual] == library.encode([text or "" for text in texts])
    assert [(row.decoded, row.other) for row in actual] == [
        (text or "", "mine") for text in texts
    ]
    assert rows(encode_documents(make_corpus(spark, []), model)) == []


def test_encodes_invalid_utf8_and_two_columns_in_one_select(spark, model, library):
    # The invalid UTF-8 byte is deliberate, synthetic corruption.
    encoded_df = spark.range(1).select(
        encode_text(F.unhex(F.lit("61ff")).cast("string"), model),
        encode_text(F.lit("b"), model),
    )
    assert list(encoded_df.first()) == library.encode(["a�", "b"])
