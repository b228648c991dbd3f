"""Pretrained BPE tokenizers, applied word by word.

Token ids are serialized as binary values of little-endian unsigned 32-bit integers, which training
code can read with ``numpy.frombuffer(ids, "<u4")``.
"""

import json
import os
import string
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from changewarden.errors import UsageError
from changewarden.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_segments,
    flatten_bytes,
)
from changewarden.llm.words import span_hashes

ID_TYPE = np.dtype("<u4")

_SPACE, _LETTER, _STOP = 1, 2, 3
_CHAR_CLASSES = (
    dict.fromkeys(string.whitespace, _SPACE)
    | dict.fromkeys(string.ascii_letters, _LETTER)
    | dict.fromkeys(".,;:!?", _STOP)
)
_BYTE_CLASSES = bytes(_CHAR_CLASSES.get(chr(byte), 0) for byte in range(256))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_MULTIBYTE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])

# The byte-level pre-tokenization regex, and a pattern for words whose character classes are the
# same in all libraries: Latin script, excluding the "<" that opens special tokens.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PLAIN_WORD = r"^[\n -;=-~\x{a1}-\x{24f}]{1,64}$"
_WORD_END, _WORD_END_ID = "<", 2**31

_PROBE_TEXT = (
    "It's 12345.6,  or so:\n\n Café au lait.\nwww.example.org! \tWe'll see?Yes "
)
_WORDS_PER_CALL = 500
_CACHE_BYTES = 32 << 20


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at boundaries no token can span, returning the words and per-text offsets.

    Splits occur before whitespace and between a letter and sentence punctuation. Splitting is
    lossless: each word keeps its leading whitespace.
    """
    data, offsets = flatten_bytes(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    before = byte_classes[:-1]
    after = byte_classes[1:]
    space_starts = np.flatnonzero((after == _SPACE) & (before != _SPACE)) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (before == _LETTER) & (after == _STOP)
    is_boundary[space_starts] = ~_IS_MULTIBYTE_SPACE_BYTE[data[space_starts - 2]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(
        pa.string()
    ).dictionary_encode(), boundaries.searchsorted(offsets)


def encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Encode each word independently and return its token ids."""
    ids = [np.empty(0, ID_TYPE)]
    counts = [np.empty(0, np.int64)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = (
            words[start : start + _WORDS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, ID_TYPE))
        counts.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return to_binary_array(
        np.concatenate(ids),
        ID_TYPE.itemsize * lengths_to_offsets(np.concatenate(counts)),
    )


def byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level vocabularies."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    unprintable = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + n): b for n, b in enumerate(unprintable)
    }


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with tasks so executors need no local copy."""

    definition: str

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file from ``directory`` or from ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", "")) / name
        if not path.is_file():
            raise UsageError(
                f"there is no tokenizer at {path}; set TOKENIZER_DIR to its folder"
            )
        return cls(path.read_text("utf-8"))

    def tokenizer(self) -> Tokenizer:
        """Create a tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable the BPE merge cache: it outlives its tokenizer and would grow with every task.
        tokenizer.model._resize_cache(0)
        return tokenizer

    @cached_property
    def ranks(self) -> dict[bytes, int] | None:
        """Token ids keyed by bytes; None unless a plain byte-level BPE with ids in merge order."""
        config = json.loads(self.definition)
        alphabet = byte_alphabet()
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        affixed = model.get("end_of_word_suffix") or model.get(
            "continuing_subword_prefix"
        )
        bracketed = all(
            _WORD_END in token["content"] for token in config["added_tokens"]
        )
        if (
            config["normalizer"]
            or affixed
            or not bracketed
            or required.items() - pre_tokenizer.items()
        ):
            return None
        tokens = [
            *alphabet,
            *("".join(pair).replace(" ", "") for pair in model["merges"]),
        ]
        ids = [model["vocab"].get(token) for token in tokens]
        if None in ids or ids[len(alphabet) :] != sorted(set(ids[len(alphabet) :])):
            return None
        return {
            bytes(map(alphabet.get, token)): token_id
            for token, token_id in zip(tokens, ids)
        }

    def require_word_tokens(self) -> None:
        """Raise ``UsageError`` if a probe text has tokens that span ``split_words`` boundaries."""
        encoder = TextEncoder(self)
        added_tokens = encoder.tokenizer.get_added_tokens_decoder().values()
        probe = _PROBE_TEXT + "".join(f"{token.content} a " for token in added_tokens)
        expected = encoder.tokenizer.encode(probe, add_special_tokens=False).ids
        if (
            encoder.encode(pa.array([probe]))[0].as_py()
            != np.array(expected, ID_TYPE).tobytes()
        ):
            raise UsageError("this tokenizer cannot be applied word by word")


class WordLookupTable:
    """Words and their token ids in flat arrays, looked up by hash and then checked for equality."""

    def __init__(self):
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.binary())
        self._hashes = np.empty(0, np.uint64)
        self._numbers = np.empty(0, np.int32)

    @staticmethod
    def _by_hash(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(words)
        hashes = span_hashes(data.tobytes() + bytes(8), offsets[:-1], np.diff(offsets))
        order = hashes.argsort()
        return hashes[order], order

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        """Append words and their token ids, assigning the next consecutive indices."""
        hashes, order = self._by_hash(words)
        positions = self._hashes.searchsorted(hashes)
        self._hashes = np.insert(self._hashes, positions, hashes)
        self._numbers = np.insert(self._numbers, positions, len(self.words) + order)
        self.words = pa.concat_arrays([self.words, words.cast(pa.string())])
        self.ids = pa.concat_arrays([self.ids, ids.cast(pa.binary())])

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's index, or -1. If stored words share a hash, only one can be found."""
        indices = np.full(len(words), -1, np.int32)
        if len(self.words):
            hashes, order = self._by_hash(words)
            indices[order] = self._numbers.take(
                self._hashes.searchsorted(hashes), mode="clip"
            )
            indices[np.asarray(pc.not_equal(self.words.take(indices), words))] = -1
        return indices


class TextEncoder:
    """Per-task text encoder with a size-bounded cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._known = WordLookupTable()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The reference tokenizer whose output this encoder matches."""
        return self._vocabulary.tokenizer()

    @cached_property
    def _by_rank(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "words",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=self._vocabulary.ranks,
            special_tokens={_WORD_END: _WORD_END_ID},
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words with tiktoken where possible; it gives the same ids several times faster."""
        if not self._vocabulary.ranks:
            return encode_words(self.tokenizer, words)
        is_plain = np.asarray(pc.match_substring_regex(words, _PLAIN_WORD))
        text = _WORD_END.join([*np.asarray(words.filter(is_plain)), ""])
        delimited_ids = self._by_rank.encode_to_numpy(text, allowed_special="all")
        counts = np.diff(np.flatnonzero(delimited_ids == _WORD_END_ID), prepend=-1) - 1
        ids = to_binary_array(
            delimited_ids[delimited_ids != _WORD_END_ID],
            ID_TYPE.itemsize * lengths_to_offsets(counts),
        )
        if is_plain.all():
            return ids
        ids = pa.concat_arrays(
            [ids, encode_words(self.tokenizer, words.filter(~is_plain))]
        )
        return ids.take(np.argsort(~is_plain, kind="stable").argsort())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        if self._known.words.nbytes + self._known.ids.nbytes > _CACHE_BYTES:
            self._known = WordLookupTable()
        words, offsets = split_words(texts)
        indices = self._known.find(words.dictionary)
        cache_misses = words.dictionary.filter(indices < 0)
        indices[indices < 0] = len(self._known.words) + np.arange(len(cache_misses))
        self._known.add(cache_misses, self._encode_words(cache_misses))
        return concat_segments(
            self._known.ids.take(indices).take(words.indices), offsets
        )
