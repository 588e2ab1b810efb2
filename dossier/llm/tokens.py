"""Token ids of whole Arrow text columns, with each distinct word encoded once.

For tokenizers that drop white space and never join characters across it, a
text's ids are its words' ids in a row. Words repeat, so a worker keeps the ids
of those it has met. Plain Latin words skip the tokenizer's text rules and go
straight to its model; all others pass through the whole tokenizer. Tokenizers
that treat white space in another way encode each text as a whole.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dossier.llm.words import text_chunks

SLICE_BYTES = 6_000_000
MAX_KEPT = 500_000   # words whose ids a worker keeps; it starts anew beyond that
# The split rule under which words can be encoded one by one, as tokenizer files state it.
WORD_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The same rule for lower-case words of printable ASCII and the accented Latin letters U+00DF to U+024F.
LATIN_WORD = re.compile("[!-@[-~ß-öø-ɏ]+")
LATIN_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ɏ]+|[0-9]|[^a-z0-9ß-öø-ɏ]+")


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER, _SIGN = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[97:123] = True
_SIGN[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True


def part_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case A-Z and put a space between a Latin letter and a sign after it, where the word rule splits anyway.

    Far fewer different words are left that way: ``end``, ``end,`` and ``End`` become one and a comma.
    """
    data = _LOWER[data]
    letter = _LETTER[data]
    # Two-byte letters from U+00C0 to U+027F, without the signs for times (C3 97) and divided by (C3 B7).
    lead = (data[:-1] >= 0xC3) & (data[:-1] <= 0xC9)
    letter[1:] |= lead & ~((data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7)))
    # The small form of U+0130 (C4 B0) ends in a combining dot, which is no letter.
    letter[1:] &= ~((data[:-1] == 0xC4) & (data[1:] == 0xB0))
    at = np.flatnonzero(letter[:-1] & _SIGN[data[1:]]) + 1
    return np.insert(data, at, 32), offsets + np.searchsorted(at, offsets)


def byte_letters() -> dict[int, str]:
    """The printable stand-ins that byte-level tokenizers use for bytes: themselves if printable, else from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class TextEncoder:
    """Encodes Arrow text columns with one tokenizer file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        rules = json.loads(self.tokenizer.to_str())
        steps = (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
        self.by_word = (len(steps) == 2 and steps[0]["type"] == "Split" and steps[0]["pattern"].get("Regex") == WORD_RULE
                        and steps[0]["behavior"] == "Removed" and steps[0]["invert"] and steps[1]["type"] == "ByteLevel"
                        and [n["type"] for n in (rules["normalizer"] or {}).get("normalizers", [])]
                        == ["NFC", "Replace", "Lowercase"])
        self.special = re.compile(b"|".join(re.escape(t["content"].encode()) for t in rules["added_tokens"]) or b"(?!)",
                                  re.IGNORECASE)
        self.letters = byte_letters()
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.first = np.zeros(1 << 18, np.int32)
        self.length = np.zeros(1 << 18, np.int32)
        self.used = 0

    def _word(self, word: str, plain: bool) -> list[int]:
        if plain and LATIN_WORD.fullmatch(word) and word == word.lower():  # Š and Ł lie among the small letters
            parts = [word] if word.isalpha() else LATIN_PARTS.findall(word)
            return [t.id for part in parts for t in self.tokenizer.model.tokenize(
                part if part.isascii() else part.encode().decode("latin-1").translate(self.letters))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _numbers(self, words: list[str], plain: bool) -> np.ndarray:
        """A number per word, under which its ids are kept."""
        if len(self.number) + len(words) > MAX_KEPT and self.number:
            self.forget()
        out = np.empty(len(words), np.int64)
        for at, word in enumerate(words):
            number = self.number.get(word)
            if number is None:
                ids = self._word(word, plain)
                number = self.number[word] = len(self.number)
                if self.used + len(ids) > len(self.ids):
                    self.ids = np.append(self.ids, np.zeros(len(self.ids) + len(ids), np.uint32))
                if number >= len(self.first):
                    self.first = np.append(self.first, np.zeros_like(self.first))
                    self.length = np.append(self.length, np.zeros_like(self.length))
                self.ids[self.used:self.used + len(ids)] = ids
                self.first[number], self.length[number] = self.used, len(ids)
                self.used += len(ids)
            out[at] = number
        return out

    def encode(self, column: pa.Array, slice_bytes: int = SLICE_BYTES):
        """Per slice of texts, ``(ids of all, offsets)``: text ``i`` of the slice has ids ``offsets[i]`` to ``offsets[i + 1]``.

        Nulls count as empty texts. Smaller slices take less memory and a little more time.
        """
        if not self.by_word:
            for batch in range(0, len(column), 256):
                texts = pc.fill_null(column.slice(batch, 256), "").to_pylist()
                found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
                yield (np.array([i for ids in found for i in ids], np.uint32),
                       np.append(0, np.cumsum([len(ids) for ids in found])).astype(np.int64))
            return
        for _, _, data, offsets in text_chunks(column, slice_bytes):
            # Where special tokens are spelled out, the words must stay as they are.
            plain = not self.special.search(data)
            if plain:
                data, offsets = part_words(data, offsets)
            words = pc.ascii_split_whitespace(pa.Array.from_buffers(
                pa.large_string(), len(offsets) - 1,
                [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(np.ascontiguousarray(data))]))
            coded = words.flatten().dictionary_encode()
            numbers = self._numbers(coded.dictionary.to_pylist(), plain)[coded.indices.to_numpy()]
            lengths = self.length[numbers]
            ends = np.append(0, np.cumsum(lengths, dtype=np.int64))
            ids = self.ids[np.repeat(self.first[numbers] - ends[:-1].astype(np.int32), lengths)
                           + np.arange(ends[-1], dtype=np.int32)]
            yield ids, ends[np.append(0, np.cumsum(words.value_lengths().to_numpy()))]


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file; a worker keeps it, with the words it knows, from task to task."""
    return TextEncoder(path)
