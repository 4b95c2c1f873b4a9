"""A cuckoo filter over hexadecimal digests (Fan et al., CoNEXT 2014)."""

from array import array
from collections.abc import Collection

SLOTS_PER_BUCKET = 4
MAX_KICKS = 500
MIN_BUCKETS = 64
_EMPTY = 0


class CuckooFilter:
    """Membership filter with no false negatives and a false positive rate of about 1 in 8,000.

    Stores a 16-bit fingerprint of each digest in one of two buckets, which allows deletion.
    """

    def __init__(self, table: bytes):
        self._slots = array("H", table)
        self.buckets = len(self._slots) // SLOTS_PER_BUCKET

    @classmethod
    def of(
        cls, digests: Collection[str], n_buckets: int = MIN_BUCKETS
    ) -> "CuckooFilter":
        """Build a filter, doubling ``n_buckets`` (a power of two) until all digests fit."""
        while True:
            cuckoo = cls(bytes(2 * SLOTS_PER_BUCKET * n_buckets))
            if len(digests) <= SLOTS_PER_BUCKET * n_buckets and all(
                map(cuckoo.add, digests)
            ):
                return cuckoo
            n_buckets *= 2

    def to_bytes(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: str) -> bool:
        fingerprint, *buckets = self._places(digest)
        return self._find(fingerprint, *buckets) is not None

    def add(self, digest: str) -> bool:
        """Add a digest. Return False on overflow, which loses a fingerprint and requires a rebuild."""
        fingerprint, bucket, alt_bucket = self._places(digest)
        free_slot = self._find(_EMPTY, bucket, alt_bucket)
        for kick in range(MAX_KICKS):
            if free_slot is not None:
                self._slots[free_slot] = fingerprint
                return True
            slot = bucket * SLOTS_PER_BUCKET + (fingerprint + kick) % SLOTS_PER_BUCKET
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            bucket = self._other_bucket(bucket, fingerprint)
            free_slot = self._find(_EMPTY, bucket)
        return False

    def remove(self, digest: str) -> None:
        """Remove a digest, which must have been added previously."""
        fingerprint, *buckets = self._places(digest)
        self._slots[self._find(fingerprint, *buckets)] = _EMPTY

    def _places(self, digest: str) -> tuple[int, int, int]:
        fingerprint = int(digest[:4], 16) or 1
        bucket = int(digest[4:16], 16) % self.buckets
        return fingerprint, bucket, self._other_bucket(bucket, fingerprint)

    def _other_bucket(self, bucket: int, fingerprint: int) -> int:
        return bucket ^ ((fingerprint * 0x9E3779B97F4A7C15 >> 32) % self.buckets)

    def _find(self, value: int, *buckets: int) -> int | None:
        for bucket in buckets:
            bucket_slots = self._slots[
                bucket * SLOTS_PER_BUCKET : (bucket + 1) * SLOTS_PER_BUCKET
            ]
            if value in bucket_slots:
                return bucket * SLOTS_PER_BUCKET + bucket_slots.index(value)
        return None
