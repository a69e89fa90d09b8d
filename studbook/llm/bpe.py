"""Byte-level BPE with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning the pair's bytes would encode to the same two tokens (Berglund and van der Merwe, 2023).
The encoder therefore needs no merge queue. It takes the longest Aho-Corasick match at the current
position, falls back to shorter tokens until one is compatible, and backtracks if none is. Dead ends
are memoized, so encoding takes linear time even for an arbitrarily long word.
"""

import json
import re
import struct
from functools import cache
from pathlib import Path

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from studbook.llm.frames import quoted_col, text_or_empty, with_derived_columns
from studbook.llm.tasks import Memo, broadcast_model, concat_ranges, make_row_udf

# Byte-level pre-tokenization regex, with placeholders for letters, numbers and whitespace.
WORD_PATTERN = (
    "'(?:s|t|re|ve|m|ll|d)| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)

# Tokenizer files store these bytes unchanged and map the rest to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_TO_LATIN_1 = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), 256)
)

_NUM_BYTE_TOKENS = 256
_NON_BMP_PATTERN = re.compile(r"[^\x00-\uffff]")


def encode_texts(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each text, matching the tokenizers library.

    No tokens are inserted, truncated or padded; special tokens in the text map to their ids. Null
    and empty texts have no tokens. Rows are encoded independently, so duplicates get the same
    result. The tokenizer's JSON file is read on the driver and need not exist on the executors.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    encoder = broadcast_model(docs.sparkSession, Encoder(tokenizer, library_splitter()))

    def encode(text: str) -> np.ndarray:
        return encoder.value.encode(text)

    encoded = make_row_udf(docs.sparkSession, encode, "array<int>")(
        text_or_empty(text_col)
    )
    return with_derived_columns(
        docs,
        encoded,
        lambda ids: {"token_ids": ids, "n_tokens": F.size(ids).cast("long")},
    )


def decode_tokens(
    docs: DataFrame, tokenizer_path: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids, including special tokens, into a ``decoded`` column.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    bytes become replacement characters.
    """
    decoder = broadcast_model(
        docs.sparkSession, Decoder(read_tokenizer(tokenizer_path))
    )

    def decode(ids: np.ndarray | None) -> str:
        return "" if ids is None else decoder.value.decode(ids)

    decoded = make_row_udf(docs.sparkSession, decode, "string")(quoted_col(ids_col))
    return docs.withColumn("decoded", decoded)


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add the ``encode_texts`` and ``decode_tokens`` columns using one Python worker per task.

    Chaining those functions needs two workers. ``packed_ids`` holds the same ids in the training
    file format: little-endian unsigned 32-bit integers.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    codec = Encoder(tokenizer, library_splitter()), Decoder(tokenizer)
    model = broadcast_model(docs.sparkSession, codec)

    def round_trip(text: str) -> tuple[np.ndarray, bytes, str]:
        encoder, decoder = model.value
        ids = encoder.encode(text)
        return ids, ids.tobytes(), decoder.decode(ids)

    def extract_columns(result: Column) -> dict[str, Column]:
        return {
            "token_ids": result.ids,
            "n_tokens": F.size(result.ids).cast("long"),
            "packed_ids": result.packed,
            "decoded": result.decoded,
        }

    schema = "ids array<int>, packed binary, decoded string"
    round_trip_col = make_row_udf(docs.sparkSession, round_trip, schema)(
        text_or_empty(text_col)
    )
    return with_derived_columns(docs, round_trip_col, extract_columns)


def read_tokenizer(path: str) -> dict:
    """Load a tokenizer JSON file and validate that it describes plain byte-level BPE."""
    tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or tokenizer["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in tokenizer["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer


class WordSplitter:
    """Pre-tokenizer that compiles ``WORD_PATTERN`` from the code points of each character class."""

    def __init__(self, char_classes: dict[str, np.ndarray]):
        def format_ranges(points: np.ndarray) -> str:
            runs = np.split(points, np.flatnonzero(np.diff(points) > 1) + 1)
            return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)

        def compile_pattern(limit: int) -> re.Pattern:
            ranges = {
                name: format_ranges(points[points < limit])
                for name, points in char_classes.items()
            }
            return re.compile(WORD_PATTERN.format(**ranges))

        # Regex character classes use a lookup table for the BMP but a slow range scan beyond it.
        self.first_plane = compile_pattern(0x10000)
        self.all_planes = compile_pattern(0x110000)

    def split(self, text: str) -> list[str]:
        """Split the text into words."""
        pattern = self.all_planes if _NON_BMP_PATTERN.search(text) else self.first_plane
        return pattern.findall(text)


@cache
def library_splitter() -> WordSplitter:
    """Build a splitter for the tokenizers library's Unicode version, which differs from Python's."""

    def get_code_points(char_class: str) -> np.ndarray:
        char_filter = normalizers.Replace(Regex(f"[^{char_class}]+"), "")
        blocks = (range(start, start + 0x800) for start in range(0, 0x110000, 0x800))
        texts = ("".join(map(chr, block)) for block in blocks if 0xD800 not in block)
        return np.array(
            [ord(char) for text in texts for char in char_filter.normalize_str(text)]
        )

    char_classes = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
    return WordSplitter(
        {name: get_code_points(pattern) for name, pattern in char_classes.items()}
    )


class Encoder:
    """Backtracking BPE encoder. Tokens are indexed by rank: bytes first, then merges in order."""

    def __init__(self, tokenizer: dict, splitter: WordSplitter):
        model = tokenizer["model"]
        self.merged: dict[tuple[int, int], int] = {}
        self.halves = [(byte, byte) for byte in range(_NUM_BYTE_TOKENS)]
        ranks = self._replay_merges(model["merges"])

        ids = {
            token.translate(_TO_LATIN_1): token_id
            for token, token_id in model["vocab"].items()
        }
        self.packed_ids = [struct.pack("<I", ids[token]) for token in ranks]
        self.sizes = [len(token) for token in ranks]
        self.shorter = [
            next(
                (
                    ranks[token[:-i]]
                    for i in range(1, len(token))
                    if token[:-i] in ranks
                ),
                None,
            )
            for token in ranks
        ]
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in ranks.items():
            self.automaton.add_word(token, rank)
        self.automaton.make_automaton()

        added_tokens = tokenizer["added_tokens"]
        self.specials = {
            token["content"]: struct.pack("<I", token["id"]) for token in added_tokens
        }
        alternation = "|".join(
            map(re.escape, sorted(self.specials, key=len, reverse=True))
        )
        self.special_pattern = re.compile(f"({alternation or '(?!)'})")
        self.splitter, self.words = splitter, Memo(self._encode_word)

    def encode(self, text: str) -> np.ndarray:
        """Encode the text as token ids."""
        packed = []
        for i, part in enumerate(self.special_pattern.split(text)):
            if i % 2:
                packed.append(self.specials[part])
            else:
                packed += map(self.words.__getitem__, self.splitter.split(part))
        return np.frombuffer(b"".join(packed), "<i4")

    def _replay_merges(self, merges: list) -> dict[str, int]:
        """Populate the merge table and return the rank of every token that encoding can produce."""
        ranks = {chr(byte): byte for byte in range(_NUM_BYTE_TOKENS)}
        defined = set(ranks)
        for merge in merges:
            pair = merge.split(" ") if isinstance(merge, str) else merge
            left, right = (token.translate(_TO_LATIN_1) for token in pair)
            if not defined.issuperset((left, right)):
                raise ValueError(
                    f"The merge {merge} uses a token that no earlier merge makes"
                )
            defined.add(left + right)
            if (
                left in ranks
                and right in ranks
                and self._compatible(ranks[left], ranks[right])
            ):
                ranks[left + right] = self.merged[ranks[left], ranks[right]] = len(
                    self.halves
                )
                self.halves.append((ranks[left], ranks[right]))
        return ranks

    def _compatible(self, left: int, right: int) -> bool:
        """Check that no merge across the tokens' boundary precedes the merges that produce them."""
        merged, halves = self.merged, self.halves
        rank_limit = no_merge_rank = len(halves)
        while merged.get((left, right), no_merge_rank) >= rank_limit:
            if left < _NUM_BYTE_TOKENS and right < _NUM_BYTE_TOKENS:
                return True
            # Split the token that was merged later. Merges of equal rank apply left to right.
            if left > right:
                rank_limit, left = left, halves[left][1]
            else:
                rank_limit, right = right + 1, halves[right][0]
        return False

    def _encode_word(self, word: str) -> bytes:
        byte_chars = word.encode().decode("latin-1")
        sizes = self.sizes
        prefixes = self.shorter
        longest_match = [0] * (len(byte_chars) + 1)
        for last_index, token in self.automaton.iter(byte_chars):
            longest_match[last_index + 1 - sizes[token]] = token

        tokens = []
        dead_ends = set()
        position = 0
        token = longest_match[0]
        while position < len(byte_chars):
            end = position + sizes[token]
            if end not in dead_ends and (
                not tokens or self._compatible(tokens[-1], token)
            ):
                tokens.append(token)
                position, token = end, longest_match[end]
            elif prefixes[token] is not None:
                token = prefixes[token]
            else:
                dead_ends.add(position)
                token = tokens.pop()
                position -= sizes[token]
        return b"".join(map(self.packed_ids.__getitem__, tokens))


class Decoder:
    """BPE decoder that stores all token bytes in one array, with a start offset per token id."""

    def __init__(self, tokenizer: dict):
        bytes_by_id = {
            token_id: token.translate(_TO_LATIN_1).encode("latin-1")
            for token, token_id in tokenizer["model"]["vocab"].items()
        } | {
            token["id"]: token["content"].encode()
            for token in tokenizer["added_tokens"]
        }
        token_bytes = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        self.data = np.frombuffer(b"".join(token_bytes), np.uint8)
        self.offsets = np.cumsum([0, *map(len, token_bytes)])

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text."""
        valid_ids = ids[(ids >= 0) & (ids < len(self.offsets) - 1)].astype(np.intp)
        starts = self.offsets[valid_ids]
        text_bytes = self.data[
            concat_ranges(starts, self.offsets[valid_ids + 1] - starts)
        ]
        return text_bytes.tobytes().decode(errors="replace")
