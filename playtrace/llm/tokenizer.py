"""A published tokenizer as a value that can be sent to executors and applied to Arrow arrays.

Encoding dominates every job that needs tokens, and most words have been seen before. Where a
vocabulary cannot join a word to the white space or punctuation after it, texts are cut there and
the tokenizer's library encodes each distinct word once. The ids are those of the whole text.
"""

import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from hashlib import sha256
from importlib.metadata import version
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNK_BYTES = 3 << 20
_MEMORY_BYTES = 32 << 20
_WORDS_PER_CALL = 256
_EMPTY_WORD_TABLE = pa.schema(
    {"word": pa.large_string(), "ids": pa.large_binary()}
).empty_table()
# Fits every token that could reach across one of the cuts of ``_cut_into_words``.
_CROSS_BOUNDARY_PATTERN = re.compile("[^ ▁][ ▁]|\n|[a-z][.,]")


class _TokenizerBackend(NamedTuple):
    """``encode`` takes single words if ``by_word``, and then each text must begin with ``prefix``."""

    encode: Callable[[list[str]], list[list[int]]]
    by_word: bool
    prefix: str = ""


class Tokenizer:
    """A ``tokenizers`` (``.json``) or ``sentencepiece`` (``.model``) file.

    The file is read where the job is submitted; executors need no copy. No begin or end token is
    added, nothing is truncated or padded, and special strings in a text get the library's default.
    """

    def __init__(self, path: str | Path):
        path = Path(path)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path.name} is neither a .json nor a .model tokenizer")
        self._library_name = "tokenizers" if path.suffix == ".json" else "sentencepiece"
        self._content = path.read_bytes()
        self._known = _EMPTY_WORD_TABLE

    def __del__(self) -> None:
        """A Python worker outlives its job, and Arrow would keep the freed pages through later ones."""
        self._known = _EMPTY_WORD_TABLE
        pa.default_memory_pool().release_unused()

    @classmethod
    def named(cls, name: str, folder: str | None = None) -> "Tokenizer":
        """The file ``name`` in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], name))

    @property
    def version(self) -> str:
        """A digest that changes with the file and with the release of its library."""
        release = f"{self._library_name} {version(self._library_name)}\n"
        return sha256(release.encode() + self._content).hexdigest()

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Each text's ids as packed ``ID_TYPE`` values, a few megabytes of texts at a time."""
        texts = texts.cast(pa.large_string())
        chunk_of_text = _value_offsets(texts)[:-1] // _CHUNK_BYTES
        for start, count in zip(
            *np.unique(chunk_of_text, return_index=True, return_counts=True)[1:]
        ):
            chunk = texts.slice(start, count).fill_null("")
            yield (
                self._encode_by_word(chunk)
                if self._library.by_word
                else self._encode_each(chunk)
            )
            pa.default_memory_pool().release_unused()

    @cached_property
    def _library(self) -> _TokenizerBackend:
        load = (
            _load_tokenizers
            if self._library_name == "tokenizers"
            else _load_sentencepiece
        )
        return load(self._content)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        calls = (
            texts.slice(start, _WORDS_PER_CALL).to_pylist()
            for start in range(0, len(texts), _WORDS_PER_CALL)
        )
        ids = pa.chunked_array(
            map(self._library.encode, calls), pa.large_list(pa.uint32())
        ).combine_chunks()
        return _to_binary_array(
            ids.offsets.to_numpy() * TOKEN_ID_DTYPE.itemsize,
            pa.py_buffer(ids.values.to_numpy().astype(TOKEN_ID_DTYPE)),
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        if self._library.prefix:
            prefixed = pc.binary_replace_slice(texts, 0, 0, self._library.prefix)
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        words, first_words = _split_into_words(texts)
        words = words.dictionary_encode()
        ids = self._ids_of_distinct(words.dictionary).take(words.indices)
        return _to_binary_array(_value_offsets(ids)[first_words], ids.buffers()[2])

    def _ids_of_distinct(self, words: pa.Array) -> pa.Array:
        """Looks the words up, and encodes and remembers the others. A full memory keeps only these words."""
        found = pc.index_in(self._known["word"], words)
        places = found.drop_null().to_numpy()
        is_new = np.bincount(places, minlength=len(words)) == 0
        new = pa.table(
            {
                "word": words.filter(is_new),
                "ids": self._encode_each(words.filter(is_new)),
            }
        )
        wanted = pa.concat_tables([self._known.filter(found.is_valid()), new])
        self._known = (
            pa.concat_tables([self._known, new])
            if self._known.nbytes < _MEMORY_BYTES
            else wanted
        )
        return (
            wanted["ids"]
            .combine_chunks()
            .take(np.argsort(np.concatenate([places, np.flatnonzero(is_new)])))
        )


def _load_tokenizers(content: bytes) -> _TokenizerBackend:
    # A task has one core; the library would start a thread for each core of the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    by_word = (
        tokenizer.normalizer is None
        and isinstance(splitter, tokenizers.pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and not any(
            token.rstrip
            or token.single_word
            or _CROSS_BOUNDARY_PATTERN.search(token.content)
            for token in added
        )
    )

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            found.ids
            for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return _TokenizerBackend(encode, by_word)


def _load_sentencepiece(content: bytes) -> _TokenizerBackend:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    sample = (
        "  " + "".join(map(chr, [*range(1, 0xD800), *range(0xE000, 0x10000)])) + "  "
    )
    by_word = (
        model.normalize(sample) == f" {sample}".replace(" ", "▁")
        and model.is_byte(model.piece_to_id("<0x0A>"))
        and not any(map(_CROSS_BOUNDARY_PATTERN.search, pieces))
    )
    if not by_word:
        return _TokenizerBackend(
            lambda texts: model.encode(texts, num_threads=1), by_word
        )

    def encode_words(words: list[str]) -> list[list[int]]:
        """The library puts a space first; a line break keeps it apart, and both are dropped."""
        return [
            ids[2:]
            for ids in model.encode([f"\n{word}" for word in words], num_threads=1)
        ]

    return _TokenizerBackend(encode_words, by_word, prefix=" ")


def _value_offsets(values: pa.Array) -> np.ndarray:
    return np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, values.offset * 8
    )


def _to_binary_array(bounds: np.ndarray, data: pa.Buffer) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), data]
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts' words; also the index of each text's first word, and then the number of words.

    A cut lies before a space or line break that follows no white space, and between a small ASCII
    letter and a full stop or comma.
    """
    bounds = _value_offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    before, after = data[:-1], data[1:]
    # Beyond ASCII, all white space and sentencepiece's space mark begin with the byte C2, E1, E2 or E3.
    is_solid = (data > 0x20) & (data < 0x7F)
    is_solid[1:] |= (before > 0xC2) & (before < 0xE0)
    is_solid[2:] |= (data[:-2] == 0xE0) | (data[:-2] > 0xE3) & (data[:-2] < 0xF0)
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = is_solid[:-1] & ((after == ord(" ")) | (after == ord("\n")))
    is_cut[1:-1] |= (
        (before >= ord("a"))
        & (before <= ord("z"))
        & ((after == ord(".")) | (after == ord(",")))
    )
    is_cut[bounds] = True
    cuts = np.flatnonzero(is_cut)
    words = pa.Array.from_buffers(
        pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]
    )
    return words, np.searchsorted(cuts, bounds)
