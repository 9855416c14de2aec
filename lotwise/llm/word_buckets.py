"""Hashing words into a fixed number of buckets, so that tables by word stay bounded however many words a corpus has."""

from __future__ import annotations

import sys
from zlib import crc32

from pyspark import cloudpickle

_CACHED_WORDS = 200_000


class WordBuckets(dict):
    """The bucket of each word (UTF-8 CRC-32 modulo ``buckets``), worked out when first asked for."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, word: str | bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = found = crc32(word if isinstance(word, bytes) else word.encode()) % self.buckets
        return found


cloudpickle.register_pickle_by_value(sys.modules[__name__])
