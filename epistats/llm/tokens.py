"""Batch tokenization that encodes each distinct word once where the tokenizer allows it."""

import os
from array import array
from pathlib import Path
from string import ascii_letters

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

DEFAULT_FILE = "word_bpe_49k.json"

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_BYTES = 4
EMPTY_IDS = pa.scalar(b"", pa.large_binary())

MAX_CACHED_PARTS = 400_000

# Latin letters that normalisation never combines with their neighbours, and word-final punctuation.
LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x180))))
TRAILING_PUNCTUATION = ".,;:!?#$%&*"

PROBE_TEXT = (
    "It's  THE end,\tisn't it?!\n\n Größe 1234 été 語 (a-b) x.y...\vZürich;\fİ\r\nz "
)


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, by default from the directory set in TOKENIZER_DIR."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
        "utf-8"
    )


def _concat_ids(lists: pa.ListArray, ids: pa.Array) -> pa.Array:
    """Concatenate the packed token ids of each list's elements."""
    return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, ids), EMPTY_IDS)


class Encoder:
    """Encodes texts to the same ids as the tokenizer does, without adding special tokens.

    Many tokenizers discard whitespace and encode each word independently. If a probe text confirms
    this, token ids are cached per word, and letter-only words go straight to the tokenizer's model.
    Otherwise the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spelling = self._spelling_of_letters()
        self._letters = frozenset(map(chr, self._spelling))
        word_pattern = f"[{''.join(sorted(self._letters)) or ' '}]+"
        self._plain_with_marks = f"^({word_pattern})([{TRAILING_PUNCTUATION}]+)$"
        self._forget()
        self.goes_by_word = self._by_word(pa.array([PROBE_TEXT]))[
            0
        ].as_py() == self._whole(PROBE_TEXT)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text."""
        if self.goes_by_word:
            return self._by_word(texts).to_pylist()
        return [self._whole(text) for text in texts.to_pylist()]

    def _whole(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _as_model_sees(self, word: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        word = normalizer.normalize_str(word) if normalizer else word
        return (
            [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(word)]
            if pre_tokenizer
            else [word]
        )

    def _spelling_of_letters(self) -> dict[int, str]:
        """Map letters to their preprocessed forms; empty if per-letter translation isn't safe."""
        letters = "".join(
            letter for letter in LETTERS if len(self._as_model_sees(letter)) == 1
        )
        translation_table = {
            ord(letter): self._as_model_sees(letter)[0] for letter in letters
        }
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        has_in_word_token = any(
            not content.strip(letters + TRAILING_PUNCTUATION)
            for content in added_tokens
        )
        is_per_letter = self._as_model_sees(letters) == [
            letters.translate(translation_table)
        ]
        return translation_table if is_per_letter and not has_in_word_token else {}

    def _part(self, part: str) -> bytes:
        if not self._letters.issuperset(part):
            return self._whole(part)
        tokens = self._model.tokenize(part.translate(self._spelling))
        return array("I", [token.id for token in tokens]).tobytes()

    def _remembered(self, parts: pa.Array) -> pa.Array:
        """Return the token ids of word parts, encoding only cache misses."""
        if len(self._known_parts) > MAX_CACHED_PARTS:
            self._forget()
        n_cached = len(self._known_parts)
        dict_encoded = pa.concat_arrays([self._known_parts, parts]).dictionary_encode()
        new_parts = dict_encoded.dictionary[n_cached:].to_numpy(zero_copy_only=False)
        new_ids = pa.array(map(self._part, new_parts), pa.large_binary())
        self._known_parts = dict_encoded.dictionary
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(dict_encoded.indices[n_cached:])

    def _forget(self) -> None:
        self._known_parts, self._known_ids = pa.array([""]), pa.array([EMPTY_IDS])

    def _by_word(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        spaced_words = pc.replace_substring_regex(
            words.dictionary, self._plain_with_marks, r"\1 \2"
        )
        parts = pc.split_pattern(spaced_words, " ")
        word_token_ids = _concat_ids(parts, self._remembered(parts.flatten()))
        return _concat_ids(word_lists, word_token_ids.take(words.indices))
