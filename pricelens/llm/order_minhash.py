"""Order MinHash: document fingerprints that are sensitive to edit distance.

A text's k-mers are runs of ``k`` words.  Repeats are told apart by numbering
the occurrences, so the fingerprint sees how often a run occurs.  The
``minimal`` occurrence-numbered k-mers with the smallest hashes are kept in
text order.  Each of ``tuples`` seeds picks its ``tuple_size`` smallest of
them and hashes that choice in text order, so two texts agree on a tuple only
if they share the k-mers and their order.  The share of equal tuples estimates
how alike two texts are.

Everything is a column expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.llm.common import WORD, let

#: Low bits of a sorted value that hold a position; the hash takes the rest.
POSITION_BITS = 28


def _position(value: Column) -> Column:
    return value.bitwiseAND(F.lit((1 << POSITION_BITS) - 1))


def _hash_part(value: Column) -> Column:
    return F.shiftrightunsigned(value, POSITION_BITS)


def _tagged(hashed: Column, position: Column) -> Column:
    """The hash's high bits with the position in the low ones, so that sorting
    plain longs sorts by hash and keeps the position."""
    return hashed.bitwiseAND(F.lit(-(1 << POSITION_BITS))).bitwiseOR(position.cast("long"))


def _kmers(text: Column, k: int) -> Column:
    """Tagged hashes of all k-mers; a text of fewer words is one k-mer."""

    def of_words(words):
        last = F.greatest(F.size(words) - k, F.lit(0))
        return F.transform(
            F.sequence(F.lit(0), last),
            lambda i: _tagged(F.xxhash64(*[F.get(words, i + j) for j in range(k)]), i),
        )

    words = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)),
                        lambda w: F.xxhash64(w))
    return let(words, of_words)


def _numbered(kmers: Column) -> Column:
    """Hash every k-mer together with the number of its occurrence."""

    def of_sorted(run):
        starts = F.filter(
            F.sequence(F.lit(0), F.size(run) - 1),
            lambda i: (i == 0) | (_hash_part(F.get(run, i)) != _hash_part(F.get(run, i - 1))),
        )

        def of_starts(begin):
            def occurrences(start, r):
                end = F.coalesce(F.get(begin, r + 1), F.size(run))
                return F.transform(
                    F.slice(run, start + 1, end - start),
                    lambda v, number: _tagged(F.xxhash64(_hash_part(v), number), _position(v)),
                )

            return F.flatten(F.transform(begin, occurrences))

        return let(starts, of_starts)

    return let(F.sort_array(kmers), of_sorted)


def fingerprint(text: Column, k: int = 5, minimal: int = 48, tuples: int = 32, tuple_size: int = 2) -> Column:
    """The text's fingerprint: an array of ``tuples`` 32-bit numbers.

    Equal texts have equal fingerprints.  A null text counts as empty; all
    texts without words share one fingerprint.  Texts shorter than ``k`` words
    are compared as a whole."""
    kept = F.sort_array(
        F.transform(
            F.slice(F.sort_array(_numbered(_kmers(text, k))), 1, minimal),
            # Position first, hash last: sorting restores the text order.
            lambda v: F.shiftleft(_position(v), 64 - POSITION_BITS - 1).bitwiseOR(F.shiftrightunsigned(v, POSITION_BITS + 1)),
        )
    )

    def of_kept(ids):
        def choose(seed):
            ranked = F.sort_array(F.transform(ids, lambda v, i: _tagged(F.xxhash64(
                v.bitwiseAND(F.lit((1 << (64 - POSITION_BITS - 1)) - 1)), seed), i)))
            chosen = F.sort_array(F.transform(F.slice(ranked, 1, tuple_size), _position))
            return F.hash(F.transform(
                chosen, lambda i: F.get(ids, i.cast("int")).bitwiseAND(F.lit((1 << (64 - POSITION_BITS - 1)) - 1))))

        return F.transform(F.sequence(F.lit(1), F.lit(tuples)), choose)

    return let(kept, of_kept)


def likeness(left: Column, right: Column) -> Column:
    """Share of equal tuples of two fingerprints, from 0 to 1."""
    return let(F.zip_with(left, right, lambda a, b: a == b), lambda same: F.size(F.filter(same, lambda x: x)) / F.size(same))


def as_hex(prints: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each number."""
    return F.lower(F.array_join(F.transform(
        prints, lambda v: F.lpad(F.hex(v.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), ""))
