"""Byte-level BPE encoding and decoding, with parallel encoding of arbitrarily long texts.

A long text is recursively split in half into small chunks, regardless of token boundaries. The chunks are
encoded in separate tasks and merged pairwise. Each merge re-encodes a window of tokens around the chunk
boundary, doubling the window until both of its edges match the existing tokens. The result is identical
to encoding the whole text at once.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stargauge.errors import StargaugeError
from stargauge.llm.arrays import (
    flatten_string_array,
    flatten_list_array,
    to_list_array,
    matrix_to_list_array,
    lengths_to_offsets,
    compute_slice_bounds,
    to_string_array,
    iter_text_slices,
    sanitize_text,
)
from stargauge.llm.rows import field

# Each distinct word in a slice is encoded once, so larger slices repeat less work but need more memory.
_SLICE_BYTES = 4 << 20
_BYTES_PER_CALL = 4 << 10
_IDS_PER_DECODE = 1 << 18

# Maximum characters of context the pre-tokenizer regex uses. Each character spans up to four tokens.
_PATTERN_REACH = 4
_TOKENS_PER_CHARACTER = 4


@dataclass(frozen=True, eq=False)
class BytePairCodec:
    """A byte-level BPE tokenizer, stored as its JSON ``definition`` and the bytes of each token ID.

    Splitting a text affects pre-tokenization for fewer than ``reach`` tokens on either side of the split.
    """

    definition: str
    token_bytes: pa.Array
    reach: int

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairCodec":
        """Load a ``tokenizers`` JSON file, ignoring its truncation and padding settings."""
        config = json.loads(Path(path).read_text(encoding="utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        _validate_byte_level_tokenizer(config)
        byte_alphabet = _build_byte_alphabet()
        vocabulary = config["model"]["vocab"]
        tokens = {
            i: token.translate(byte_alphabet).encode("latin-1")
            for token, i in vocabulary.items()
        }
        tokens |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        max_added_length = max(
            (len(token["content"]) for token in config["added_tokens"]), default=0
        )
        token_bytes = pa.array(
            [tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.large_binary()
        )
        reach = _TOKENS_PER_CHARACTER * (max_added_length + _PATTERN_REACH)
        return cls(json.dumps(config), token_bytes, reach)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        return np.asarray(pc.binary_length(self.token_bytes))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text.

        Each distinct word is encoded once, which is safe because no token extends into a following space.
        """
        offsets, data = flatten_string_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        # Printable ASCII and two-byte characters from U+00C0 onwards are never whitespace.
        after_word = ((data[1:-1] > 0x20) & (data[1:-1] < 0x7F)) | (
            (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
        )
        is_boundary[2:-1] = (data[2:] == 0x20) & after_word
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_string_array(boundaries, data).dictionary_encode()
        ids = self._encode_apart(words.dictionary).take(words.indices)
        return to_list_array(
            np.asarray(ids.offsets)[np.searchsorted(boundaries, offsets)], ids.values
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token IDs, skipping unknown IDs and replacing invalid UTF-8 with U+FFFD."""
        bounds = compute_slice_bounds(
            pc.list_value_length(ids).fill_null(0), _IDS_PER_DECODE
        )
        return pa.concat_arrays(
            [self._decode_slice(ids[start:end]) for start, end in bounds]
        )

    def _decode_slice(self, ids: pa.Array) -> pa.Array:
        offsets, flat_ids = flatten_list_array(ids)
        valid_indices = np.flatnonzero(
            (flat_ids >= 0) & (flat_ids < len(self.token_bytes))
        )
        starts, data = flatten_string_array(
            self.token_bytes.take(flat_ids[valid_indices].astype(np.int32))
        )
        bounds = pairwise(starts[np.searchsorted(valid_indices, offsets)])
        return pa.array(
            [str(data[start:end], "utf-8", "replace") for start, end in bounds],
            pa.string(),
        )

    def concatenate(self, chunks: list[np.ndarray]) -> np.ndarray:
        """Merge the token IDs of consecutive chunks into the encoding of the full text."""
        if len(chunks) == 1:
            return chunks[0]
        middle = len(chunks) // 2
        return self._join(
            self.concatenate(chunks[:middle]), self.concatenate(chunks[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge two token sequences, re-encoding a window around their boundary.

        A word is correctly encoded if every adjacent token pair is the encoding of its own bytes. The
        spliced sequence is therefore exact once the window matches both sides beyond the ``reach`` of all
        three split points (the chunk boundary and the two window edges).
        """
        ids = np.concatenate([left, right])
        margin = self.reach + 1
        radius = 2 * margin
        while True:
            start = self._character_start(ids, max(len(left) - radius, 0), step=-1)
            end = self._character_start(ids, min(len(left) + radius, len(ids)), step=1)
            old_ids = ids[start:end]
            new_ids = np.asarray(
                self._encode_apart(
                    self.decode(matrix_to_list_array(old_ids[None]))
                ).values
            )
            left_matches = start == 0 or np.array_equal(
                new_ids[:margin], old_ids[:margin]
            )
            right_matches = end == len(ids) or np.array_equal(
                new_ids[-margin:], old_ids[-margin:]
            )
            if left_matches and right_matches:
                return np.concatenate([ids[:start], new_ids, ids[end:]])
            radius *= 2

    def _character_start(self, ids: np.ndarray, index: int, step: int) -> int:
        """Advance ``index`` by ``step`` until its token starts on a UTF-8 character boundary."""
        while (
            0 < index < len(ids)
            and self.token_bytes[ids[index]].as_py()[0] & 0xC0 == 0x80
        ):
            index += step
        return index

    def _encode_apart(self, segments: pa.Array) -> pa.ListArray:
        offsets = flatten_string_array(segments)[0]
        id_batches = []
        for start, end in compute_slice_bounds(np.diff(offsets), _BYTES_PER_CALL):
            strings = segments[start:end].to_numpy(zero_copy_only=False).tolist()
            [encoded] = self._tokenizer.encode_batch_fast(
                [strings], is_pretokenized=True, add_special_tokens=False
            )
            id_batches.append(np.array(encoded.ids, np.int32))
        ids = np.concatenate(id_batches)
        return to_list_array(
            np.searchsorted(lengths_to_offsets(self._token_lengths[ids]), offsets), ids
        )


def encode_texts(
    docs_df: DataFrame,
    codec: BytePairCodec,
    id_col: str = "doc_id",
    text_col: str = "text",
    leaf_size: int = 32_768,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row's full text, without adding special tokens.

    Texts of up to ``leaf_size`` bytes are encoded without a shuffle. Longer texts are split into chunks of
    at most that many characters. Null or empty text produces no tokens. Rows with null or duplicate
    document IDs are preserved, empty input gives empty output, and other columns are ignored.
    ``round_trip`` adds a ``decoded`` text column without sending the tokens to a second Python process.
    """
    texts_df = docs_df.select(
        F.col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    encoded_schema = f"{field(texts_df, 'doc_id')}, ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    chunk_fields = f"{field(texts_df, 'doc_id')}, digest binary, leaf long"

    def build_columns(doc_ids: pa.Array, ids: pa.Array) -> dict[str, pa.Array]:
        return {"doc_id": doc_ids, "ids": ids} | (
            {"decoded": codec.decode(ids)} if round_trip else {}
        )

    def encode_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            yield pa.record_batch(
                build_columns(batch["doc_id"], codec.encode(batch["text"]))
            )

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            yield batch.drop_columns("text").append_column(
                "ids", codec.encode(batch["text"])
            )

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            for doc_id, text in zip(batch["doc_id"], batch["text"].to_pylist()):
                chunks = _split_recursively(text, leaf_size)
                digest = xxhash.xxh3_128_digest(text.encode())
                keys = {
                    "doc_id": pa.repeat(doc_id, len(chunks)),
                    "digest": pa.repeat(digest, len(chunks)),
                }
                yield pa.record_batch(
                    keys | {"leaf": np.arange(len(chunks)), "text": chunks}
                )

    def merge_chunks(chunks: pa.Table) -> pa.Table:
        offsets, flat_ids = flatten_list_array(chunks.sort_by("leaf")["ids"])
        ids = matrix_to_list_array(
            codec.concatenate(np.split(flat_ids, offsets[1:-1]))[None]
        )
        return pa.table(
            build_columns(chunks["doc_id"][:1], ids) | {"count": chunks["count"][:1]}
        )

    is_long = F.octet_length("text") > leaf_size
    chunks_df = texts_df.filter(is_long).mapInArrow(
        split_into_chunks, f"{chunk_fields}, text string"
    )
    # The count aggregation deduplicates rows, and its shuffle distributes each text's chunks across tasks.
    long_texts_df = (
        chunks_df.groupBy(*chunks_df.columns)
        .count()
        .mapInArrow(encode_chunks, f"{chunk_fields}, count long, ids array<int>")
        .groupBy("doc_id", "digest")
        .applyInArrow(merge_chunks, f"{encoded_schema}, count long")
        .withColumn("count", F.explode(F.sequence(F.lit(1), "count")))
    )
    return (
        texts_df.filter(~is_long)
        .mapInArrow(encode_short_texts, encoded_schema)
        .union(long_texts_df.drop("count"))
    )


def decode_ids(ids: Column | str, codec: BytePairCodec) -> Column:
    """Decode a column of token IDs to text, keeping special tokens.

    Null lists decode to empty strings. Null and unknown IDs are skipped.
    """
    return F.arrow_udf(lambda id_lists: codec.decode(id_lists), "string")(ids)


def _split_recursively(text: str, leaf_size: int) -> list[str]:
    if len(text) <= leaf_size:
        return [text]
    middle = len(text) // 2
    return _split_recursively(text[:middle], leaf_size) + _split_recursively(
        text[middle:], leaf_size
    )


def _build_byte_alphabet() -> dict[int, int]:
    """Map the vocabulary's placeholder characters (U+0100 onwards) to non-printable bytes.

    Printable bytes are stored as their Latin-1 characters and need no mapping.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return dict(enumerate(sorted(set(range(0x100)) - printable), start=0x100))


def _validate_byte_level_tokenizer(config: dict) -> None:
    """Reject tokenizers that do not preserve the input bytes, since their chunks cannot be merged."""
    model = config["model"]
    pre_tokenizer = {"use_regex": True} | (config["pre_tokenizer"] or {})
    is_plain_bpe = model["type"] == "BPE" and not any(
        map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        )
    )
    is_byte_level = pre_tokenizer == pre_tokenizer | {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    added_tokens_valid = not any(
        " " in token["content"]
        or token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        for token in config["added_tokens"]
    )
    if config["normalizer"] or not (
        is_plain_bpe and is_byte_level and added_tokens_valid
    ):
        raise StargaugeError(
            "the tokenizer must be plain byte-level BPE that neither changes nor drops text"
        )
