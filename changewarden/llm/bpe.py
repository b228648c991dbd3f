"""BPE encoding and decoding using a lookup table of the corpus's distinct words.

Merging is the expensive part of BPE and words repeat, so each distinct word is encoded once. The
join back to the documents is split by frequency to avoid skew. The most frequent words, which would
be hot keys, go in a size-limited table for a map-side join. All other words use a shuffle join and
are reassembled by position.
"""

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewarden.errors import UsageError
from changewarden.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_segments,
    flatten_bytes,
)
from changewarden.llm.frames import (
    is_among_most_frequent,
    select_id_and_text,
    map_slices,
    stage,
)
from changewarden.llm.tokenizing import (
    ID_TYPE,
    WordLookupTable,
    Vocabulary,
    byte_alphabet,
    encode_words,
    split_words,
)
from changewarden.operators.joins import lookup_join

# Together with the frequent word limit, this caps the size of the table sent to every task.
_MAX_FREQUENT_WORD_LENGTH = 32
# Codes are varints of up to three bytes, seven bits each. Code 0 is reserved for rare words.
_MAX_CODES = 1 << 21
_CODE_SLICE_BYTES = 1 << 18


def build_word_table(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its ``occurrences`` and token ``ids``."""
    vocabulary.require_word_tokens()

    def count_words(batches):
        for batch in batches:
            words, _ = split_words(batch["text"])
            yield words.dictionary, np.bincount(words.indices)

    def encode_batches(batches):
        tokenizer = vocabulary.tokenizer()
        for batch in batches:
            yield *batch.columns, encode_words(tokenizer, batch["word"])

    schema = "word string, occurrences long"
    texts = select_id_and_text(docs).select("text")
    partial_counts = map_slices(texts, count_words, schema)
    word_counts = partial_counts.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return map_slices(
        word_counts, encode_batches, f"{schema}, ids binary", sized_by="word"
    )


def _pack_codes(codes: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Encode word codes as varints, so the most frequent words take one byte."""
    widths = 1 + (codes >= 1 << 7).astype(np.int8) + (codes >= 1 << 14)
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    data[byte_offsets[1:] - 1] = codes & 127
    for digit in (1, 2):
        multibyte = np.flatnonzero(widths > digit)
        data[byte_offsets[multibyte + 1] - 1 - digit] = (
            codes[multibyte] >> 7 * digit & 127 | 128
        )
    return to_binary_array(data, byte_offsets[row_offsets])


def _unpack_codes(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(packed)
    end_indices = np.flatnonzero(data < 128)
    widths = np.diff(end_indices, prepend=-1)
    codes = data[end_indices].astype(np.int32)
    for digit in (1, 2):
        multibyte = np.flatnonzero(widths > digit)
        codes[multibyte] |= (data[end_indices[multibyte] - digit] & 127).astype(
            np.int32
        ) << 7 * digit
    return codes, np.searchsorted(end_indices, offsets)


def _with_text_key(texts: DataFrame) -> DataFrame:
    """Return each text with a join ``key`` that is not shared by any different text.

    The key is shuffled with every rare word, so the text is hashed only if ``doc_id`` is not unique.
    """
    has_unique_ids = texts.groupBy("doc_id").count().filter("count > 1").isEmpty()
    text_hash = F.lit(0).cast("long") if has_unique_ids else F.xxhash64("text")
    return texts.select(
        F.struct("doc_id", text_hash.alias("text_hash")).alias("key"), "text"
    )


def _encode_rare_words(
    texts: DataFrame, lookup: WordLookupTable, word_table: DataFrame
) -> DataFrame:
    """Return the token ids of each text's rare words by position, omitting texts with none."""

    def extract_rare_words(batches):
        for batch in batches:
            words, row_offsets = split_words(batch["text"])
            rare_indices = np.flatnonzero(
                (lookup.find(words.dictionary) < 0)[words.indices]
            )
            row_indices = np.searchsorted(row_offsets, rare_indices, side="right") - 1
            rare_words = words.take(rare_indices).dictionary_decode()
            yield batch["key"].take(row_indices), rare_indices - row_offsets[
                row_indices
            ], rare_words

    schema = "key struct<doc_id: long, text_hash: long>, position int, word string"
    occurrences = map_slices(texts, extract_rare_words, schema)
    # A four-byte position prefix sorts the same way as a struct, with less shuffle data.
    prefixed_ids = F.concat(F.unhex(F.lpad(F.hex("position"), 8, "0")), "ids")
    sorted_ids = F.sort_array(F.collect_set(prefixed_ids))
    return (
        lookup_join(occurrences, word_table.select("word", "ids"), "word", "inner")
        .groupBy("key")
        .agg(
            F.transform(sorted_ids, lambda word: F.substr(word, F.lit(5))).alias(
                "rare_ids"
            )
        )
    )


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    frequent_words: int = 1 << 19,
    decoded: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, matching the ``tokenizers`` library.

    ``frequent_words`` caps the lookup table sent to the tasks and does not affect the result.
    ``decoded`` adds the ``text`` from ``decode_documents`` without a second Python worker per task.

    Null or empty texts produce no ids, and long texts are never truncated. Duplicate rows and rows
    with a null id each produce a result. Other columns are ignored. Empty input gives empty output.
    """
    if not 0 <= frequent_words < _MAX_CODES:
        raise UsageError(f"frequent_words must be below {_MAX_CODES}")
    word_table = stage(build_word_table(docs, vocabulary))
    is_frequent = is_among_most_frequent(word_table, frequent_words) & (
        F.octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH
    )
    top_words = (
        word_table.filter(is_frequent)
        .toArrow()
        .sort_by([("occurrences", "descending")])
    )
    lookup = WordLookupTable()
    lookup.add(top_words["word"].combine_chunks(), top_words["ids"].combine_chunks())
    word_ids = lookup.ids
    decoders = [_build_decoder(vocabulary)] if decoded else []

    def assign_word_codes(batches):
        for batch in batches:
            words, row_offsets = split_words(batch["text"])
            codes = (lookup.find(words.dictionary) + 1)[words.indices]
            yield batch["key"], _pack_codes(codes, row_offsets)

    def assemble_token_ids(batches):
        for batch in batches:
            codes, row_offsets = _unpack_codes(batch["codes"])
            rare_ids = batch["rare_ids"].flatten().cast(word_ids.type)
            codes[codes == 0] = len(word_ids) + 1 + np.arange(len(rare_ids))
            ids = concat_segments(
                pa.concat_arrays([word_ids, rare_ids]).take(codes - 1), row_offsets
            )
            yield batch["key"].field("doc_id"), ids, *(
                decode(ids) for decode in decoders
            )

    texts = _with_text_key(select_id_and_text(docs))
    rare_tokens = stage(_encode_rare_words(texts, lookup, word_table))
    schema = "key struct<doc_id: long, text_hash: long>, codes binary"
    word_codes = map_slices(texts, assign_word_codes, schema)
    joined = word_codes.join(rare_tokens, "key", "left")
    schema = "doc_id long, ids binary" + ", text string" * decoded
    return map_slices(joined, assemble_token_ids, schema, "codes", _CODE_SLICE_BYTES)


def build_piece_table(vocabulary: Vocabulary) -> tuple[pa.Table, bytes]:
    """Return a table of each token's ``id`` and ``piece``, and the separator between pieces."""
    tokens = vocabulary.tokenizer().get_vocab(with_added_tokens=True)
    decoder = (json.loads(vocabulary.definition)["decoder"] or {}).get("type")
    if decoder not in (None, "ByteLevel"):
        raise UsageError(f"decoders of type {decoder} are not supported")
    alphabet = byte_alphabet() if decoder else {}
    pieces = [
        (
            bytes(map(alphabet.get, token))
            if alphabet.keys() >= set(token)
            else token.encode()
        )
        for token in tokens
    ]
    table = pa.table({"id": pa.array(tokens.values(), pa.uint32()), "piece": pieces})
    return table, b"" if decoder else b" "


def _build_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], list[str]]:
    table, separator = build_piece_table(vocabulary)
    pieces = table["piece"].combine_chunks()
    # Ids are dense, so an array serves as the lookup index. The last entry catches out-of-range ids.
    id_to_row = np.full(pc.max(table["id"]).as_py() + 2, -1, np.int32)
    id_to_row[table["id"]] = np.arange(len(table))

    def decode(ids: pa.Array) -> list[str]:
        data, byte_offsets = flatten_bytes(ids)
        matches = id_to_row.take(data.view(ID_TYPE), mode="clip")
        row_offsets = byte_offsets // ID_TYPE.itemsize
        row_offsets -= np.flatnonzero(matches < 0).searchsorted(row_offsets)
        row_pieces = pa.LargeListArray.from_arrays(
            row_offsets, pieces.take(matches[matches >= 0])
        )
        texts = pc.binary_join(row_pieces, separator).to_pylist()
        return [text.decode(errors="replace") for text in texts]

    return decode


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text`` for every row, including special tokens.

    The piece table has one row per vocabulary entry, so a map-side join avoids shuffling tokens.
    Null ``ids`` are treated as empty, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    Duplicate rows each produce a result. Other columns are ignored.
    """
    decoder = _build_decoder(vocabulary)

    def decode_batches(batches):
        for batch in batches:
            yield *batch.columns, decoder(batch["ids"])

    df = encoded.select(
        F.col("doc_id").cast("long"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    return map_slices(
        df, decode_batches, "doc_id long, ids binary, text string", sized_by="ids"
    )
