"""Filter a large table by key, using a Bloom filter to avoid shuffling the whole table."""

from pyspark.sql import DataFrame

from tillbook.functions.columns import derive_columns, named
from tillbook.operators.relational import join_skewed
from tillbook.workspace import materialize_table

# A key's hash selects one of 262,144 slots, and one bit in each of that slot's four words.
_SLOT_BITS = 18
_BIT_MASKS = {
    f"_word{word}": f"shiftleft(1L, int(shiftright(_hash, {_SLOT_BITS + 6 * word}) & 63))"
    for word in range(4)
}
_MIGHT_CONTAIN = " AND ".join(
    f"(nvl({word}, 0) & {mask}) != 0" for word, mask in _BIT_MASKS.items()
)


class BloomFilter:
    """A Bloom filter over `keys`, whose columns form a composite key. It is broadcastable for any number of keys.

    It only pre-filters rows for an exact join or aggregate. The false positive rate grows with the number of keys.
    `matching` and `split` re-read `keys`, so materialize them as a table first.
    """

    def __init__(self, keys: DataFrame):
        self._keys = keys
        word_aggregates = named(
            **{word: f"bit_or({mask})" for word, mask in _BIT_MASKS.items()}
        )
        self._slots = materialize_table(
            self._hashed(keys).groupBy("_slot").agg(*word_aggregates)
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus any false positives."""
        return self._filtered(rows, _MIGHT_CONTAIN)

    def strangers(self, rows: DataFrame) -> DataFrame:
        """Return the rows that the filter rules out: the complement of `candidates`."""
        return self._filtered(rows, f"NOT ({_MIGHT_CONTAIN})")

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match a key, without false positives. Keys containing a null never match."""
        return self._joined(rows, "left_semi")

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a wide, materialized table into matched and unmatched rows.

        False positives are identified from the key columns alone, so very few full rows are shuffled.
        """
        false_positive_filter = BloomFilter(
            self._joined(rows.select(self._keys.columns), "left_anti")
        )
        rows_to_verify = false_positive_filter.candidates(rows)
        matched = false_positive_filter.strangers(self.candidates(rows)).union(
            self.matching(rows_to_verify)
        )
        return matched, self.strangers(rows).union(
            self._joined(rows_to_verify, "left_anti")
        )

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        return join_skewed(
            self.candidates(rows), self._keys, self._keys.columns, how
        ).select(rows.columns)

    def _filtered(self, rows: DataFrame, condition: str) -> DataFrame:
        probed = self._hashed(rows).join(self._slots.hint("broadcast"), "_slot", "left")
        return probed.filter(condition).select(rows.columns)

    def _hashed(self, rows: DataFrame) -> DataFrame:
        hashed = derive_columns(
            rows, _hash=f"xxhash64({', '.join(self._keys.columns)})"
        )
        return derive_columns(hashed, _slot=f"_hash & {2**_SLOT_BITS - 1}")


def split_duplicate_candidates(
    rows: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible duplicates on `keys` and rows known to be unique. Nulls compare as equal."""
    duplicate_filter = BloomFilter(
        rows.groupBy(*keys).count().filter("count > 1").select(*keys)
    )
    return duplicate_filter.candidates(rows), duplicate_filter.strangers(rows)
