"""Tokenize full texts using a tokenizer file from the `tokenizers` library."""

import json
import os
import re
import string
from array import array
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column

from tenura.llm.batches import Kernel, map_texts

ID_BYTES = 4
CHUNK_BYTES = 20 << 20
WORDS_PER_CALL = 500

# Normalizer and pre-tokenizer config for lowercase BPE with end-of-word suffixes, as stored in a tokenizer file.
# With this config, encoding each word separately yields the same IDs as encoding the full text.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# For a sequence of Latin letters, these steps only lowercase it and split off any trailing punctuation.
LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PLAIN_WORD = f"^[{LATIN_LETTERS}]+[[:punct:]]*$"
END_OF_WORD = "</w>"


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer definition that is serialized with each task, so executors don't need the file.

    No special tokens are added, and nothing is truncated. With `special_as_text`, special tokens that appear
    literally in the input are encoded as ordinary text.
    """

    definition: str
    special_as_text: bool = False

    @classmethod
    def from_file(
        cls, name: str, directory: str | None = None, special_as_text: bool = False
    ) -> "Tokenizer":
        """Load a tokenizer file from `directory`, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            ),
            special_as_text,
        )

    def ids(self, text: Column | str) -> Column:
        """Return the token IDs packed as little-endian uint32 bytes. Null text yields no tokens."""
        return self._apply(text, lambda ids: ids, "binary")

    def count(self, text: Column | str) -> Column:
        """Return the number of tokens in the text."""
        return self._apply(
            text, lambda ids: pc.divide(pc.binary_length(ids), ID_BYTES), "bigint"
        )

    def _apply(
        self, text: Column | str, postprocess: Kernel, return_type: str
    ) -> Column:
        encoder_cls = (
            _WordEncoder
            if _supports_word_level_encoding(json.loads(self.definition))
            else _Encoder
        )

        def create_kernel() -> Kernel:
            encode = encoder_cls(self).encode
            return lambda texts: postprocess(encode(texts))

        return map_texts(text, create_kernel, return_type, CHUNK_BYTES)


def _supports_word_level_encoding(definition: dict) -> bool:
    return (
        definition["normalizer"]
        == {"type": "Sequence", "normalizers": WORD_NORMALIZERS}
        and definition["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": WORD_SPLITTERS}
        and definition["model"].get("end_of_word_suffix") == END_OF_WORD
        and all(
            re.fullmatch(r"<\S+>", token["content"])
            for token in definition["added_tokens"]
        )
    )


class _Encoder:
    def __init__(self, tokenizer: Tokenizer):
        self.library = tokenizers.Tokenizer.from_str(tokenizer.definition)
        self.library.encode_special_tokens = tokenizer.special_as_text
        self.library.no_truncation()
        self.library.no_padding()

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        return pa.array(map(self._ids, texts.to_pylist()), pa.binary())

    def _ids(self, text: str) -> bytes:
        return array(
            "I", self.library.encode(text, add_special_tokens=False).ids
        ).tobytes()


class _WordEncoder(_Encoder):
    """Produces the same IDs as `_Encoder` several times faster by encoding each distinct word once per chunk.

    Normalization and pre-tokenization cost more than the BPE merges, so plain letter sequences skip those steps.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.merges = tokenizers.Tokenizer(self.library.model)
        self.merges.pre_tokenizer = tokenizers.pre_tokenizers.CharDelimiterSplit(" ")
        pre_tokenize = self.library.pre_tokenizer.pre_tokenize_str
        self.byte_spellings = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in LATIN_LETTERS
        }
        self.word_ends = [
            token_id
            for token, token_id in self.library.get_vocab().items()
            if token.endswith(END_OF_WORD)
        ]

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        words = pc.ascii_split_whitespace(texts)
        return pc.binary_join(
            pa.ListArray.from_arrays(
                words.offsets, _encode_distinct(self._words, words.flatten())
            ),
            b"",
        )

    def _words(self, words: pa.StringArray) -> pa.BinaryArray:
        is_plain = pc.match_substring_regex(words, PLAIN_WORD)
        letters = pc.utf8_lower(
            pc.if_else(is_plain, pc.ascii_rtrim(words, string.punctuation), None)
        )
        remainder = pc.if_else(is_plain, pc.utf8_ltrim(words, LATIN_LETTERS), words)
        encoded_parts = _encode_distinct(self._letters, letters), _encode_distinct(
            super().encode, remainder
        )
        return pc.binary_join_element_wise(*encoded_parts, b"", null_handling="replace")

    def _letters(self, words: pa.StringArray) -> pa.BinaryArray:
        ids = array("I")
        for start in range(0, len(words), WORDS_PER_CALL):
            line = " ".join(
                words[start : start + WORDS_PER_CALL].to_numpy(zero_copy_only=False)
            )
            ids.extend(
                self.merges.encode_batch_fast([line.translate(self.byte_spellings)])[
                    0
                ].ids
            )
        ends = np.flatnonzero(np.isin(ids, self.word_ends)) + 1
        offsets = (np.concatenate([[0], ends]) * ID_BYTES).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )


def _encode_distinct(encode: Kernel, texts: pa.StringArray) -> pa.BinaryArray:
    dict_encoded = texts.dictionary_encode()
    return encode(dict_encoded.dictionary).take(dict_encoded.indices)
