"""Order MinHash fingerprints (Marçais et al., 2019), which reflect edit distance and not only shared content.

The k-mers of a text are numbered by occurrence, so that repeats count. Each slot of a fingerprint selects the few
smallest numbered k-mers under its own random permutation, sorts them by position in the text, and hashes that
tuple. Two texts match in a slot only if they select the same k-mers *and* contain them in the same order.

The permutations follow fast similarity sketching (Dahlgaard et al., 2017). Every k-mer is assigned to one slot, and a
slot ranks its assigned k-mers first, then all others by a slot-specific hash. This avoids correlated slots on short
texts, while a long text with enough k-mers in every slot needs just one sort for all of them.

Everything here is a row-level Spark SQL expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    array_union,
    coalesce,
    col,
    concat_ws,
    exists,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    octet_length,
    pmod,
    regexp_extract_all,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from footfall.llm.expressions import bind, count_below, indices, split_words

# Each k-mer is packed into one non-negative sort key: hash in the high bits, text position in the low bits.
_HASH_BITS, _POSITION_BITS = 32, 31
_DIGITS_PER_SLOT = 4

# Words longer than this many bytes are treated as unspaced text and split into overlapping character 4-grams.
_MAX_WORD_LENGTH = 32
_CHAR_4GRAM_PATTERN = "(?s)(?=(.{4}))."


@dataclass(frozen=True)
class OrderMinHash:
    """Fingerprint parameters. Fingerprints are only comparable if computed with the same parameters.

    Attributes:
        k: Number of tokens per k-mer. A text with fewer, even an empty one, is a single k-mer.
        tuple_size: Number of k-mers selected per slot. With 1, k-mer order is ignored.
        by_characters: If true, tokens are code points. Otherwise they are words, or 4-grams of unspaced text.
    """

    k: int = 2
    tuple_size: int = 2
    n_slots: int = 64
    by_characters: bool = False

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.n_slots) < 1:
            raise ValueError("k, tuple_size and n_slots must be positive")

    def of(self, text: Column) -> Column:
        """Compute the fingerprint of the full text, as four hex digits per slot. Null is treated as empty text."""
        tokens = (
            split(coalesce(text, lit("")), "")
            if self.by_characters
            else _tokenize(text)
        )
        return bind(
            bind(bind(tokens, self._kmers_by_content), _hash_with_occurrence),
            self._slots,
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the fraction of matching slots in two fingerprints, from 0 to 1, or null if either is null."""

        def split_slots(fingerprint: Column) -> Column:
            return regexp_extract_all(fingerprint, lit("." * _DIGITS_PER_SLOT), 0)

        matches = zip_with(split_slots(left), split_slots(right), lambda x, y: x == y)
        return array_size(array_remove(matches, False)) / self.n_slots

    def _kmers_by_content(self, tokens: Column) -> Column:
        starts = indices(greatest(size(tokens) - (self.k - 1), lit(1)))
        return sort_array(
            transform(
                starts,
                lambda start: _pack_entry(
                    xxhash64(F.slice(tokens, start + 1, self.k)), start
                ),
            )
        )

    def _slots(self, kmers: Column) -> Column:
        slot_width = (2 ** (_HASH_BITS + _POSITION_BITS) - 1) // self.n_slots

        def select_kmers(slot: Column) -> Column:
            def fill_slot(assigned: Column) -> Column:
                rehashed = transform(
                    kmers,
                    lambda entry, idx: _pack_entry(
                        xxhash64(slot, _unpack_hash(entry)), idx
                    ),
                )
                smallest = F.slice(sort_array(rehashed), 1, self.tuple_size)
                fallback = transform(
                    smallest, lambda entry: kmers[_unpack_position(entry).cast("int")]
                )
                filled = F.slice(array_union(assigned, fallback), 1, self.tuple_size)
                return when(size(assigned) == self.tuple_size, assigned).otherwise(
                    filled
                )

            slot_start = slot.cast("long") * slot_width
            candidates = F.slice(
                kmers, count_below(kmers, slot_start) + 1, self.tuple_size
            )
            return bind(
                F.filter(candidates, lambda entry: entry - slot_start < slot_width),
                fill_slot,
            )

        def hash_slot(slot: Column) -> Column:
            unpacked = transform(
                select_kmers(slot),
                lambda entry: struct(
                    _unpack_position(entry), _unpack_hash(entry).alias("hash")
                ),
            )
            slot_hash = pmod(
                xxhash64(slot, sort_array(unpacked).hash), lit(16**_DIGITS_PER_SLOT)
            )
            return lpad(F.hex(slot_hash), _DIGITS_PER_SLOT, "0")

        return lower(concat_ws("", transform(indices(lit(self.n_slots)), hash_slot)))


def _tokenize(text: Column) -> Column:
    def is_long(word: Column) -> Column:
        return octet_length(word) > _MAX_WORD_LENGTH

    def tokenize_word(word: Column) -> Column:
        return when(
            is_long(word), regexp_extract_all(word, lit(_CHAR_4GRAM_PATTERN), 1)
        ).otherwise(array(word))

    def split_long_words(words: Column) -> Column:
        return when(
            exists(words, is_long), flatten(transform(words, tokenize_word))
        ).otherwise(words)

    return bind(split_words(text), split_long_words)


def _hash_with_occurrence(kmers: Column) -> Column:
    """Hash each k-mer with its occurrence number, which is its offset from the first equal k-mer in sorted order."""

    def rehash(entry: Column, idx: Column) -> Column:
        n_previous = idx - count_below(kmers, entry - _unpack_position(entry))
        occurrence = when(
            _unpack_hash(get(kmers, idx - 1)) == _unpack_hash(entry), n_previous
        ).otherwise(0)
        return _pack_entry(
            xxhash64(_unpack_hash(entry), occurrence), _unpack_position(entry)
        )

    return sort_array(transform(kmers, rehash))


def _pack_entry(hash_value: Column, position: Column) -> Column:
    return shiftleft(
        shiftrightunsigned(hash_value, 64 - _HASH_BITS), _POSITION_BITS
    ).bitwiseOR(position)


def _unpack_hash(entry: Column) -> Column:
    return shiftright(entry, _POSITION_BITS)


def _unpack_position(entry: Column) -> Column:
    return entry.bitwiseAND(2**_POSITION_BITS - 1)


def fingerprint_documents(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of each text as ``output_col``, replacing any existing column of that name.

    Identical texts, including duplicate rows, get identical fingerprints, and null, empty and blank texts share one.
    K-mers with the same hash are ordered by position. Other columns pass through, and there is no shuffle. Long texts
    are not truncated, and empty input produces empty output.
    """
    return docs.withColumn(output_col, minhash.of(col(text_col)))
