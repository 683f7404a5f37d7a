"""A cuckoo filter: a set that takes 16 bits an entry, forgets on request and may mistake a stranger for a member."""

from __future__ import annotations

import numpy as np

#: Places that a bucket gains at a time, and the share of all places that may be taken.
PLACES, FULL = 4, 0.85
#: Rounds of moving entries about before all buckets get more places.
ROUNDS = 100


class CuckooFilter:
    """Entries are unsigned 64-bit hashes. Each leaves a 16-bit tag in one of two buckets; the tag and either bucket give the other."""

    def __init__(self, buckets: int | np.ndarray):
        """``buckets``: their number, a power of two, or the content of another filter."""
        self.tags = np.zeros((buckets, PLACES), np.uint16) if isinstance(buckets, int) else buckets
        self.dice = np.random.default_rng(7)

    @classmethod
    def for_entries(cls, n: int) -> CuckooFilter:
        return cls(1 << max(4, int(np.ceil(np.log2(max(1, n) / (PLACES * FULL))))))

    @classmethod
    def from_bytes(cls, buckets: int, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(buckets, -1).copy())

    def to_bytes(self) -> bytes:
        return self.tags.tobytes()

    def _other(self, bucket: np.ndarray, tag: np.ndarray) -> np.ndarray:
        return bucket ^ (tag.astype(np.int64) * 0x5BD1E995 & (len(self.tags) - 1))

    def _find(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tag = np.maximum(entries >> np.uint64(48), 1).astype(np.uint16)
        bucket = (entries & np.uint64(len(self.tags) - 1)).astype(np.int64)
        return tag, bucket, self._other(bucket, tag)

    def __contains__(self, entry: int) -> bool:
        return bool(self.contains(np.array([entry], np.uint64))[0])

    def contains(self, entries: np.ndarray) -> np.ndarray:
        tag, one, other = self._find(entries)
        return (self.tags[one] == tag[:, None]).any(axis=1) | (self.tags[other] == tag[:, None]).any(axis=1)

    def _widen(self) -> None:
        self.tags = np.hstack([self.tags, np.zeros((len(self.tags), PLACES), np.uint16)])

    def insert(self, entries: np.ndarray) -> None:
        """Add entries that are not members yet."""
        tag, bucket, _ = self._find(entries)
        while np.count_nonzero(self.tags) + len(tag) > FULL * self.tags.size:
            self._widen()
        rounds = 0
        while len(tag):
            rounds += 1
            if rounds % ROUNDS == 0:
                self._widen()
            # One entry for each bucket at a time: into a free place, or in place of another that moves on.
            some = np.unique(bucket, return_index=True)[1]
            rows = self.tags[bucket[some]]
            free = (rows == 0).any(axis=1)
            place = np.where(free, (rows == 0).argmax(axis=1), self.dice.integers(0, rows.shape[1], len(some)))
            moved = self.tags[bucket[some], place]
            self.tags[bucket[some], place] = tag[some]
            tag[some], bucket[some] = moved, self._other(bucket[some], moved)
            left = tag > 0
            tag, bucket = tag[left], bucket[left]

    def delete(self, entries: np.ndarray) -> None:
        """Remove entries, all of which must be members."""
        tag, one, other = self._find(entries)
        while len(tag):
            pair = np.minimum(one, other) << 16 | tag
            some = np.unique(pair, return_index=True)[1]
            here = np.where((self.tags[one[some]] == tag[some, None]).any(axis=1), one[some], other[some])
            place = (self.tags[here] == tag[some, None]).argmax(axis=1)
            self.tags[here, place] = 0
            tag, one, other = (np.delete(x, some) for x in (tag, one, other))
