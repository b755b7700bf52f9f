"""Tokenize text with a ``tokenizers`` file, caching the token ids of each distinct segment."""

import json
import os
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cardrisk.llm.arrays import to_list_array, lengths_to_offsets

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

_REMEMBERED_SEGMENTS = 1_000_000
_SEGMENTS_PER_CALL = 2_000
_SEGMENTS_PER_STRING = 200


def _build_byte_lookup(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_LETTER = _build_byte_lookup(ascii_letters.encode())
_ENDS_WORD = _build_byte_lookup(b".,;:!?\n")
# Control characters, space, and the UTF-8 lead bytes of all other Unicode whitespace.
_MAY_BE_SPACE = _build_byte_lookup(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")


class Segments(NamedTuple):
    """Texts split at pre-token boundaries. Text i is ``strings[firsts[i]:firsts[i + 1]]``."""

    strings: pa.StringArray
    firsts: np.ndarray


def split_into_segments(texts: pa.StringArray) -> Segments:
    """Split texts before a word's leading space and between a letter and trailing punctuation.

    These boundaries depend on only two adjacent characters and never fall inside a pre-token, so
    encoding the segments separately gives the same token ids as encoding the whole text.
    """
    texts = texts.cast(pa.string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    text_bytes = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[:-2] = (text_bytes[:-1] == ord(" ")) & ~_MAY_BE_SPACE.take(
        text_bytes[1:]
    )
    is_boundary[1:-1] |= _IS_LETTER.take(text_bytes[:-1]) & _ENDS_WORD.take(
        text_bytes[1:]
    )
    is_boundary[offsets - offsets[0]] = True
    bounds = (np.flatnonzero(is_boundary) + offsets[0]).astype(np.int32)
    strings = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), data_buffer
    )
    return Segments(strings, np.searchsorted(bounds, offsets))


class Encoder:
    """A byte-level BPE tokenizer that caches the token ids of up to a million segments.

    When broadcast, each Python worker reuses its cache across tasks. No special tokens are added.
    With ``special_as_text``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, path: str | Path, special_as_text: bool = True):
        definition = json.loads(Path(path).read_text(encoding="utf-8"))
        pre_tokenizer = json.dumps(definition["pre_tokenizer"])
        if (
            '"ByteLevel"' not in pre_tokenizer
            or '"add_prefix_space": true' in pre_tokenizer
        ):
            raise ValueError(
                f"{path} is not a byte-level tokenizer without a prefix space"
            )
        disabled_options = dict.fromkeys(["truncation", "padding", "post_processor"])
        self._definition = json.dumps(definition | disabled_options)
        self._special_as_text = special_as_text
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode_texts(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        segments = split_into_segments(texts)
        ids = self.encode_segments(segments.strings)
        return (
            ids.flatten().to_numpy(),
            lengths_to_offsets(ids.value_lengths().to_numpy())[segments.firsts],
        )

    def encode_segments(self, segments: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each segment, tokenizing only cache misses."""
        if len(self._known) > _REMEMBERED_SEGMENTS:
            # Frequent segments tend to be cached early, so evict the newer half.
            retained = slice(_REMEMBERED_SEGMENTS // 2)
            self._known, self._known_ids = (
                self._known[retained],
                self._known_ids[retained],
            )
        cached_count = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, segments]).dictionary_encode()
        self._known = dict_encoded.dictionary
        batch_starts = range(cached_count, len(self._known), _SEGMENTS_PER_CALL)
        new_ids = [
            self._encode(self._known[i : i + _SEGMENTS_PER_CALL]) for i in batch_starts
        ]
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return self._known_ids.take(dict_encoded.indices[cached_count:])

    def _encode(self, segments: pa.StringArray) -> pa.ListArray:
        """Tokenize segments in concatenated chunks, since long strings encode twice as fast.

        A word with a leading space can be appended to any segment without changing the tokens.
        """
        is_chunk_start = ~np.asarray(pc.match_substring_regex(segments, r"^ \pL"))
        is_chunk_start[::_SEGMENTS_PER_STRING] = True
        starts = np.flatnonzero(is_chunk_start)
        strings = segments.to_pylist()
        chunks = [
            "".join(strings[a:b]) for a, b in pairwise([*starts.tolist(), len(strings)])
        ]
        encodings = self._tokenizer.encode_batch(chunks, add_special_tokens=False)

        segment_offsets = lengths_to_offsets(pc.utf8_length(segments).to_numpy())
        token_offsets = np.array(
            [start for enc in encodings for start, _ in enc.offsets], int
        )
        token_offsets += np.repeat(
            segment_offsets[starts], [len(enc) for enc in encodings]
        )
        ids = pa.array(
            [token_id for enc in encodings for token_id in enc.ids], pa.uint32()
        )
        return to_list_array(
            ids, np.diff(np.searchsorted(token_offsets, segment_offsets))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._special_as_text
        return tokenizer


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Path(tokenizer_dir or os.environ[TOKENIZER_FOLDER_VARIABLE], name)
