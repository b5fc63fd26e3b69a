"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus repeat. If a tokenizer never merges across word boundaries, texts are therefore split into
words, and each Python worker encodes a word once and caches the result. The ids match those from encoding whole texts.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from staycast.errors import OptionError
from staycast.llm.arrays import GOLDEN_RATIO_64, as_lists, lengths_to_offsets, mix64
from staycast.llm.texts import SPACE_BYTE, Texts
from staycast.sources import files
from staycast.sources.workspace import ship_package

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_MAX_REMEMBERED_BYTES, _SLOT_BITS = 48 << 20, 22
_SLICE_BYTES = 2 << 20
_WORDS_PER_CALL = 512
# The Latin-1 letters, none of which combines with an adjacent character, and a pattern for a UTF-8 word made of them.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD_PATTERN = rb"^ ?([A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+\z"
# Punctuation that is split from a preceding letter. Excludes the apostrophe and the brackets used in special tokens.
_PUNCTUATION_BYTES = b".,;:!?#$%&*"
# Covers every pre-tokenization rule. If splitting this text changes its ids, the encoder falls back to whole texts.
_PROBE_TEXT = "It's a test, isn't it.\nYes.\n\n  3 more... 12,345.6 ÉTÉ é  x\t y\r\nz (a.b) !\n's  ,A!b?c;d:e#f$g%h&i*j. "


def get_tokenizer_path(name: str, folder: files.Location | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the local directory in ``TOKENIZER_DIR``."""
    if folder is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise OptionError(
            f"Name the folder of the tokenizers, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return files.child(
        (
            f"file://{Path(os.environ[TOKENIZER_DIR_ENV_VAR]).resolve()}"
            if folder is None
            else folder
        ),
        name,
    )


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer and its end-of-document id. The definition is broadcast, so tasks need no access to its file."""

    definition: Broadcast
    size: int
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, path: files.Location, end_id: int
    ) -> "Vocabulary":
        """Load a tokenizer's JSON file from any file system that Spark can access."""
        definition = files.read_bytes(spark, path)
        size = Tokenizer.from_buffer(definition).get_vocab_size()
        if not 0 <= end_id < size:
            raise OptionError(
                f"The end id {end_id} is not among the {size} ids of {path}"
            )
        ship_package(spark)
        return cls(spark.sparkContext.broadcast(definition), size, end_id)

    def encode(self, texts: Texts) -> Iterator[np.ndarray]:
        """Yield each text's ids in the smallest unsigned dtype, appending ``end_id`` but no other special tokens."""
        encoder = _get_encoder(self.definition.value)
        for _, batch in texts.slices(_SLICE_BYTES):
            ids, offsets = encoder.encode(batch)
            yield from np.split(
                np.insert(ids, offsets[1:], self.end_id),
                offsets[1:-1] + np.arange(1, len(batch)),
            )
        # The Python worker is reused, and its next task may need the memory.
        pa.default_memory_pool().release_unused()


class _Encoder:
    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.min_scalar_type(self._tokenizer.get_vocab_size() - 1)
        # Each hash slot holds the index of the last word cached under that hash. Slots initially point to the empty
        # word, a sentinel that is never looked up.
        self._words = pa.array([b""])
        self._ids = self._ids_of(self._words)
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._spelling = {
            ord(char): self._prepared(f"{char}a").removesuffix("a")
            for char in f" {_PLAIN_LETTERS}"
        }
        added_tokens = " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = Texts.of(
            pa.array([f"{_PROBE_TEXT}{added_tokens} camelCase {_PLAIN_LETTERS}"])
        )
        self._by_word = (
            self._word_ids(_pretokenize(probe)[0].to_arrow()).values
            == self._ids_of(probe.to_arrow()).values
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        if not self._by_word:
            ids_by_text = self._ids_of(texts.to_arrow())
            return ids_by_text.values.to_numpy(), ids_by_text.offsets.to_numpy()
        words, word_offsets = _pretokenize(texts)
        dict_encoded = words.to_arrow().dictionary_encode()
        ids_by_word = self._recall(dict_encoded.dictionary.cast(pa.binary())).take(
            dict_encoded.indices
        )
        return (
            ids_by_word.values.to_numpy(),
            ids_by_word.offsets.to_numpy()[word_offsets],
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, encoding and caching any misses.

        A full cache evicts its newer half, because the frequent words are in the older half.
        """
        while self._words.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
            self._slots[self._slots >= len(self._words)] = 0
        slots = _slots(Texts.of(words))
        indices = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(indices), words))
        indices[misses] = self._slots[slots[misses]] = len(self._words) + np.arange(
            len(misses)
        )
        new_words = words.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._word_ids(new_words)])
        return self._ids.take(indices)

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Like ``_ids_of``, but 3x faster for words of plain letters, which go directly to the tokenizer's model."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        plain_words = words.filter(is_plain).to_numpy(zero_copy_only=False)
        plain_ids = [
            [token.id for token in tokenize(word.decode().translate(char_map))]
            for word in plain_words
        ]
        other_ids = self._ids_of(words.filter(~is_plain))
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([pa.array(plain_ids, other_ids.type), other_ids]).take(
            indices
        )

    def _prepared(self, text: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to get the text that its model would receive."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    def _ids_of(self, strings: pa.Array) -> pa.ListArray:
        """Encode each string independently. Batching them as one pre-tokenized input avoids per-result overhead."""
        ids = [np.empty(0, self._id_type)]
        lengths = [np.empty(0, np.int64)]
        for start in range(0, len(strings), _WORDS_PER_CALL):
            batch = strings[start : start + _WORDS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            decoded = [value.decode(errors="replace") for value in batch]
            encoding = self._tokenizer.encode(
                decoded, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, self._id_type))
            lengths.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=len(decoded)
                )
            )
        return as_lists(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> _Encoder:
    return _Encoder(definition)


def _slots(words: Texts) -> np.ndarray:
    """Hash the first 16 bytes of each word to a cache slot."""
    windows = np.ndarray(
        len(words.data) + 9,
        "<u8",
        np.append(words.data, np.zeros(16, np.uint8)),
        strides=(1,),
    )
    starts = words.offsets[:-1]
    lengths = np.diff(words.offsets)
    hashes = np.uint64(0)
    for byte_offset in (0, 8):
        excess_bits = 8 * (8 - np.clip(lengths - byte_offset, 0, 8))
        hashes = mix64(
            hashes + (windows[starts + byte_offset] << excess_bits.astype(np.uint64))
        )
    return (hashes * GOLDEN_RATIO_64 >> np.uint64(64 - _SLOT_BITS)).astype(np.intp)


def _pretokenize(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Split texts into words that keep their leading whitespace, and return the index of each text's first word too.

    Splits occur only next to visible ASCII characters, so none falls inside a run of Unicode whitespace.
    """
    data = texts.data
    is_visible = texts.between("!", "~")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == SPACE_BYTE) & is_visible[1:]
    is_boundary[1:-1] |= is_visible[:-1] & (
        (data[1:] == SPACE_BYTE) | (data[1:] == ord("\n"))
    )
    after_letter = (texts.between("a", "z") | texts.between("A", "Z"))[:-1]
    is_boundary[1:-1] |= after_letter & reduce(
        np.logical_or, (data[1:] == byte for byte in _PUNCTUATION_BYTES)
    )
    is_boundary[texts.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return Texts(data, offsets), np.searchsorted(offsets, texts.offsets)
