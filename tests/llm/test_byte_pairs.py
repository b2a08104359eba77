import hashlib
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stargauge.errors import StargaugeError
from stargauge.execution import create_local_df
from stargauge.llm import queries
from stargauge.llm.byte_pairs import BytePairCodec, decode_ids, encode_texts
from tests.llm import made_up

# Fragments whose tokenization depends on the adjacent text.
FRAGMENTS = [
    *" \n\t  \x85\x1c'!=0aésl🙂你",
    "'ll",
    "'s",
    " the",
    "<|endoftext|>",
    "<|end",
    "ab",
]
RUNS = st.tuples(
    st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 1, 2, 3, 90, 700])
)
TEXTS = st.lists(RUNS, max_size=40).map(
    lambda runs: "".join(fragment * count for fragment, count in runs)
)


@pytest.fixture(scope="module")
def codec():
    return queries.load_byte_pair_codec()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )


def encode_unchunked(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None, max_examples=300)
@given(parts=st.lists(TEXTS, min_size=1, max_size=4))
def test_chunked_encoding_matches_unchunked_encoding(codec, tokenizer, parts):
    encoded = codec.encode(made_up.texts_array(parts)).to_pylist()
    assert encoded == [encode_unchunked(tokenizer, part) for part in parts]
    concatenated = codec.concatenate([np.array(ids, np.int32) for ids in encoded])
    assert concatenated.tolist() == encode_unchunked(tokenizer, "".join(parts))


def test_concatenate_repairs_splits_in_special_tokens_and_contractions(
    codec, tokenizer
):
    padding = made_up.prose(0, 150)
    middle = " we'll  <|endoftext|>'s!'s \n\n 🙂"
    text = padding + middle + padding
    for split in range(len(padding), len(padding + middle)):
        parts = [
            np.array(encode_unchunked(tokenizer, part), np.int32)
            for part in (text[:split], text[split:])
        ]
        assert codec.concatenate(parts).tolist() == encode_unchunked(tokenizer, text)


def test_digests_match_tokenizer_on_sample_and_edge_case_rows(
    spark, tokenizer, corpus, corpus_dir
):
    expected = Counter()
    for row in corpus:
        ids = encode_unchunked(tokenizer, row["text"])
        expected[
            row["doc_id"],
            len(ids),
            digest(",".join(map(str, ids))),
            digest(row["text"] or ""),
        ] += 1
    assert Counter(queries.token_round_trip(spark, corpus_dir).collect()) == expected


def test_small_leaf_size_does_not_change_token_ids(spark, codec, tokenizer):
    texts = [
        "你好🙂" * 300,
        "=" * 3001,
        made_up.prose(1, 500).replace(" ", ""),
        " " * 999 + "x",
    ]
    actual = encode_texts(
        made_up.make_documents_df(spark, made_up.make_rows(texts)), codec, leaf_size=37
    ).collect()
    assert [row.ids for row in sorted(actual)] == [
        encode_unchunked(tokenizer, text) for text in texts
    ]


def test_decoding_invalid_and_unknown_ids_matches_tokenizer(spark, codec, tokenizer):
    id_lists = [
        [],
        [50256, 127],
        [99_999, 40],
        np.random.default_rng(0).integers(300, size=500).tolist(),
    ]
    rows = [{"ids": ids} for ids in [*id_lists, None, [None, -1, 40]]]
    actual = (
        create_local_df(spark, rows, "ids array<int>")
        .select(decode_ids("ids", codec))
        .collect()
    )
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [text for (text,) in actual] == [*expected, "", "I"]


def test_rejects_lossy_tokenizer():
    with pytest.raises(StargaugeError, match="byte-level"):
        BytePairCodec.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_empty_input_returns_no_token_ids(codec, no_docs):
    assert encode_texts(no_docs, codec).collect() == []
