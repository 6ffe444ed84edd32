"""Compact MinHash fingerprints for estimating the Jaccard similarity of texts in Spark SQL.

Each shingle is hashed once. The hash's top bits select a bin, and each bin keeps its minimum hash
(Li, Owen and Zhang, "One Permutation Hashing", 2012). An empty bin copies the first non-empty bin
in its own random probe sequence (Shrivastava, "Optimal Densification for Fast and Accurate Minwise
Hashing", 2017). Only the lowest bits of each bin are stored (Li and König, "b-Bit Minwise
Hashing", 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistats.llm.frames import bind

PROBES = 12


def _index_sequence(size: Column | int) -> Column:
    return F.sequence(F.lit(0), F.lit(size) - 1)


@dataclass(frozen=True)
class MinHash:
    """Fingerprints of ``bins`` times ``bits`` bits, over shingles of ``shingle_words`` words.

    Texts are lowercased and split on ASCII whitespace. A text with fewer words than the shingle
    size yields one shingle, so null, empty and blank texts all have the same fingerprint.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
            or self.size % 64
        ):
            raise ValueError(
                "Bins and bits must be powers of two that fill whole 64-bit words"
            )

    @property
    def size(self) -> int:
        """The length of a fingerprint in bits."""
        return self.bins * self.bits

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of the full text as an array of 64-bit words."""
        return bind(
            bind(self.minima(self.shingle_hashes(text)), self.densified), self._packed
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two fingerprints, correcting for chance collisions."""
        low_bit_mask = int.from_bytes(
            ((2**64 - 1) // (2**self.bits - 1)).to_bytes(8), signed=True
        )

        def count_mismatches(acc: Column, difference: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(difference, shift) for shift in range(self.bits)
            )
            any_bit = reduce(lambda x, y: x.bitwiseOR(y), shifted)
            return acc + F.bit_count(any_bit.bitwiseAND(low_bit_mask))

        differences = F.zip_with(left, right, lambda x, y: x.bitwiseXOR(y))
        mismatches = F.aggregate(differences, F.lit(0), count_mismatches)
        baseline_mismatches = self.bins * (1 - 2.0**-self.bits)
        return bind(
            1 - mismatches / baseline_mismatches,
            lambda raw: F.when(raw < 0, 0.0).otherwise(raw),
        )

    def shingle_hashes(self, text: Column) -> Column:
        """Hash each shingle to a non-negative even integer."""
        words = F.array_remove(
            F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), ""
        )

        def hash_shingles(word_hashes: Column) -> Column:
            def hash_shingle_at(start: Column) -> Column:
                shingle = (
                    F.get(word_hashes, start + offset)
                    for offset in range(self.shingle_words)
                )
                return F.xxhash64(*shingle).bitwiseAND(2**63 - 2)

            num_shingles = F.greatest(
                F.size(word_hashes) - (self.shingle_words - 1), F.lit(1)
            )
            return F.transform(_index_sequence(num_shingles), hash_shingle_at)

        return bind(F.transform(words, lambda word: F.xxhash64(word)), hash_shingles)

    def minima(self, hashes: Column) -> Column:
        """Return the minimum hash of each bin, or null for an empty bin.

        The hashes are sorted together with each bin's upper bound, which is odd and acts as a
        sentinel. The element after a sentinel is then the first of the next bin.
        """
        bin_width = 2**63 // self.bins
        sentinels = F.sequence(F.lit(bin_width - 1), F.lit(2**63 - 1), F.lit(bin_width))

        def select_first_per_bin(ordered: Column) -> Column:
            return F.filter(
                ordered, lambda _, i: (i == 0) | (F.get(ordered, i - 1) % 2 == 1)
            )

        first_values = bind(
            F.sort_array(F.concat(hashes, sentinels)), select_first_per_bin
        )
        return F.transform(first_values, lambda value: F.when(value % 2 == 0, value))

    def densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its random probe sequence.

        The sequence starts with ``PROBES`` hashed probes, then falls back to all bins in hash
        order. The fallback only needs to rank the non-empty bins.
        """
        bin_shift = 64 - self.bins.bit_length()

        def fill_empty_bins(non_empty: Column) -> Column:
            def fill_bin(value: Column, bin_index: Column) -> Column:
                probes = (
                    F.xxhash64(bin_index, F.lit(attempt)) for attempt in range(PROBES)
                )
                probed_values = (
                    minima[probe.bitwiseAND(self.bins - 1).cast("int")]
                    for probe in probes
                )
                ranked = F.transform(
                    non_empty,
                    lambda donor: F.struct(
                        F.xxhash64(bin_index, F.shiftright(donor, bin_shift)),
                        donor.alias("donor"),
                    ),
                )
                return F.coalesce(value, *probed_values, F.array_min(ranked).donor)

            return F.transform(minima, fill_bin)

        return bind(F.array_compact(minima), fill_empty_bins)

    def _packed(self, values: Column) -> Column:
        bins_per_word = 64 // self.bits

        def append_bin(word: Column, bin_index: Column) -> Column:
            # Hash with the bin index so that a copied value doesn't collide in many bins at once.
            low_bits = F.xxhash64(values[bin_index], bin_index).bitwiseAND(
                2**self.bits - 1
            )
            return F.shiftleft(word, self.bits).bitwiseOR(low_bits)

        def pack_word(word_index: Column) -> Column:
            bin_indices = F.sequence(
                word_index * bins_per_word,
                word_index * bins_per_word + (bins_per_word - 1),
            )
            return F.aggregate(bin_indices, F.lit(0).cast("long"), append_bin)

        return F.transform(_index_sequence(self.size // 64), pack_word)


def with_fingerprint(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add each text's ``fingerprint``, without a shuffle. Identical texts get the same fingerprint.

    An existing column with that name is overwritten, and all others are preserved.
    """
    return docs.withColumn("fingerprint", minhash.fingerprint(F.col("text")))
