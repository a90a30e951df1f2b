"""Incrementally split a JSON session document of any size or formatting into smaller documents.

The JSON is not parsed here. Tracking quotes and bracket depth is enough to find a comma between two
heartbeats, and Spark then parses the parts. A document is valid if and only if all its parts are.
"""

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np

_ESCAPE_PATTERN = re.compile(rb"\\.", re.DOTALL)
_HEARTBEATS_KEY_PATTERN = re.compile(rb'[{,]\s*("heartbeats")\s*:\s*\Z')
_KEY_BYTES = 1024
_IS_STRUCTURAL_BYTE = np.isin(np.arange(256), list(b'"{}[],'))
_DEPTH_CHANGE = np.isin(np.arange(256), list(b"{[")).astype(np.int8) - np.isin(
    np.arange(256), list(b"}]")
)


class DocumentPart(NamedTuple):
    """A zero-indexed part. The last one represents the document, and holds only a digest if ``is_too_large``."""

    part: int
    text: bytes
    is_last: bool = True
    is_too_large: bool = False


def split_document(blocks: Iterable[bytes], max_bytes: int) -> Iterator[DocumentPart]:
    """Yield the document unchanged if it fits in ``max_bytes``, otherwise as roughly one part per block.

    Each part contains the document prefix up to the heartbeats array, followed by a slice of that array.
    The last part also includes everything after the array and the ``sha256`` of the full text. A document
    is flagged as too large if a single part would have to exceed ``max_bytes``.
    """
    blocks = iter(blocks)
    buffered_blocks = []
    size = 0
    for block in blocks:
        buffered_blocks.append(block)
        size += len(block)
        if size > max_bytes:
            yield from _split_into_parts(chain(buffered_blocks, blocks), max_bytes)
            return
    yield DocumentPart(0, b"".join(buffered_blocks))


def _split_into_parts(
    blocks: Iterator[bytes], max_bytes: int
) -> Iterator[DocumentPart]:
    buffer = bytearray()
    digest = sha256()
    part_index = 0
    key_span, array_closed = None, False
    for block, offsets, tokens, depths in _scan_json_structure(blocks):
        digest.update(block)
        offsets = offsets + len(buffer)
        buffer += block
        key_span = key_span or _find_heartbeats_key(
            buffer, offsets[(tokens == ord("[")) & (depths == 2)]
        )
        if key_span and not array_closed:
            after_key = offsets > key_span.stop
            in_array = after_key & ~np.logical_or.accumulate(after_key & (depths < 2))
            array_closed = (in_array != after_key).any()
            is_separator = (
                (tokens[:-2] == ord("}"))
                & (tokens[1:-1] == ord(","))
                & (tokens[2:] == ord("{"))
            )
            comma_offsets = offsets[1:-1][
                is_separator & (in_array & (depths == 2))[1:-1]
            ]
            # Every part repeats the prefix, so only split once the heartbeats are at least as large as it.
            if len(comma_offsets) and comma_offsets[-1] >= 2 * key_span.stop:
                yield DocumentPart(
                    part_index,
                    bytes(buffer[: comma_offsets[-1]]) + b"]}",
                    is_last=False,
                )
                part_index += 1
                del buffer[key_span.stop + 1 : comma_offsets[-1] + 1]
        if len(buffer) > max_bytes:
            for remaining_block in blocks:
                digest.update(remaining_block)
            yield DocumentPart(
                part_index,
                b'{"sha256":"%b"}' % digest.hexdigest().encode(),
                is_too_large=True,
            )
            return
    buffer[key_span.start : key_span.start] = (
        b'"sha256":"%b",' % digest.hexdigest().encode()
    )
    yield DocumentPart(part_index, bytes(buffer))


def _find_heartbeats_key(
    buffer: bytearray, bracket_offsets: np.ndarray
) -> slice | None:
    """Return the span from the ``heartbeats`` key to its array, if one of the given brackets opens that array."""
    matches = (
        _HEARTBEATS_KEY_PATTERN.search(buffer, max(offset - _KEY_BYTES, 0), offset)
        for offset in bracket_offsets.tolist()
    )
    return next(
        (slice(match.start(1), match.end()) for match in matches if match), None
    )


def _scan_json_structure(
    blocks: Iterable[bytes],
) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each block with the offsets, byte values and resulting depths of its unquoted brackets and commas."""
    pending_escape, quote_count, depth = b"", 0, 0
    for block in filter(None, blocks):
        masked_block = _ESCAPE_PATTERN.sub(b"__", pending_escape + block)[
            len(pending_escape) :
        ]
        pending_escape = b"\\" if masked_block.endswith(b"\\") else b""
        byte_values = np.frombuffer(masked_block, np.uint8)
        offsets = np.flatnonzero(_IS_STRUCTURAL_BYTE[byte_values])
        is_quote = byte_values[offsets] == ord('"')
        offsets = offsets[~is_quote & ((quote_count + np.cumsum(is_quote)) % 2 == 0)]
        depth_deltas = _DEPTH_CHANGE[byte_values[offsets]]
        yield block, offsets, byte_values[offsets], depth + np.cumsum(depth_deltas)
        quote_count = quote_count + is_quote.sum()
        depth = depth + depth_deltas.sum()
