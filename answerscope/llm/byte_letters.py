"""The characters that stand for bytes in the vocabulary files of byte-level tokenizers."""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Printable Latin-1 characters stand for their own byte, those from U+0100 on for the other bytes in order.
_OWN = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
BYTE = {chr(b): b for b in _OWN} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in _OWN)}


def as_bytes(token: str) -> bytes:
    """The bytes that a token of such a file stands for."""
    return bytes(map(BYTE.__getitem__, token))
