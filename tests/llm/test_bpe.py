import hashlib
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from arpent.llm import queries
from arpent.llm.arrays import text_bytes
from arpent.llm.bpe.codec import Codec, encode_texts, get_tokenizer_path
from arpent.llm.bpe.lexicon import Lexicon
from arpent.llm.bpe.vocabulary import load_vocabulary
from tests.llm.helpers import (
    CONFLICTING_COLUMNS,
    documents,
    random_words,
    assert_rows_equal,
)

EDGE_CASE_STRINGS = [
    " ",
    "  ",
    "\n",
    " ",
    "　",
    "\x1c",
    "\x85",
    "'",
    "s",
    "ll",
    "'ve",
    " the",
    "é",
    "²",
    "中",
    "😀",
    "aaa",
]
TEXTS = st.lists(
    st.sampled_from([*EDGE_CASE_STRINGS, "<|endoftext|>", "<|end", "ab" * 70])
    | st.text(max_size=3)
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(get_tokenizer_path())


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


def build_lexicon(vocabulary, words):
    return Lexicon.compile(
        sorted(words),
        vocabulary.merge(text_bytes(pa.array(sorted(words), pa.binary()))),
    )


def test_sample_corpus_matches_reference_tokenizer(spark, corpus, tokenizer):
    expected = []
    for doc_id, text in corpus.texts().items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
            )
        )
    assert_rows_equal(queries.token_round_trip(spark, corpus.folder), expected)


@settings(max_examples=150, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_encode_matches_reference_for_arbitrary_texts(vocabulary, tokenizer, texts):
    ids = encode_texts(
        pa.array(texts),
        vocabulary,
        build_lexicon(vocabulary, [b" the", b" thes", b"'s", b"aaa", b"\n"]),
    )
    assert ids.to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.decode(ids).to_pylist() == texts


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_300)))
def test_decode_matches_reference_for_arbitrary_ids(vocabulary, tokenizer, ids):
    decoded = vocabulary.decode(pa.array([ids, None], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [tokenizer.decode(ids, skip_special_tokens=False), ""]


def test_lexicon_shares_suffixes_and_is_memory_mapped(vocabulary, tmp_path):
    (tmp_path / "lexicon").write_bytes(
        build_lexicon(vocabulary, [b"tap", b"taps", b"top", b"tops"]).to_bytes()
    )
    lexicon = Lexicon.open(str(tmp_path / "lexicon"))
    assert len(lexicon.is_final) == 5 and not lexicon.labels.flags.writeable
    indices = lexicon.find(
        text_bytes(pa.array(["tops", "ta", "tap", "topsy", "x", "taps", "top"]))
    )
    assert indices.tolist() == [3, -1, 0, -1, -1, 1, 2]


@pytest.mark.parametrize("n_counted", [0, 6])
def test_edge_case_rows_round_trip_regardless_of_lexicon(spark, vocabulary, n_counted):
    rows = [
        (1, None),
        (2, ""),
        (3, " ".join(random_words(200_000, 0))),
        (4, "x" * 20_000),
        (4, "x" * 20_000),
        (None, "a"),
    ]
    codec = Codec.for_corpus(
        documents(spark, rows[:n_counted]), vocabulary, lexicon_words=100
    )
    decoded_df = codec.decode(codec.encode(documents(spark, rows)))
    assert_rows_equal(
        decoded_df.drop("ids"),
        [(doc_id, text or "", *CONFLICTING_COLUMNS) for doc_id, text in rows],
    )
    assert codec.encode(documents(spark, [])).collect() == []


def test_special_tokens_can_be_encoded_as_plain_text():
    plain_vocabulary = load_vocabulary(get_tokenizer_path(), match_special=False)
    assert (
        len(
            encode_texts(
                pa.array(["<|endoftext|>"]),
                plain_vocabulary,
                build_lexicon(plain_vocabulary, []),
            )[0]
        )
        > 1
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(get_tokenizer_path("word_bpe_49k.json"))
