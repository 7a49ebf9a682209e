"""Document fingerprints that change with the order of the text (order min-hash).

The unit is a run of three words together with its occurrence number: the second time a run appears in a document it is
another unit than the first.  Units are dealt to slots by hash.  Each slot selects its two least units, puts them back in
the order in which they stand in the text, and hashes that pair.  Two documents agree in a slot if they share both units
in the same order, so moved passages count as changes, which plain min-hash does not see.  Everything is a built-in
column expression, and no unit leaves its row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
EMPTY = "-"
#: A unit is one long: a hash in the upper bits, of which the topmost name its slot, and its place in the text below.
PLACE_BITS = 28
SLOT_BITS = 6


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _pack(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(-1 << PLACE_BITS)).bitwiseOR(place)


def _hash(unit: Column) -> Column:
    return F.shiftright(unit, PLACE_BITS)


def _place(unit: Column) -> Column:
    return unit.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def _slot(unit: Column) -> Column:
    return F.shiftright(unit, 64 - SLOT_BITS)


def _starts(units: Column, key: Callable[[Column], Column]) -> Column:
    """The places, from 0, at which the key of sorted units changes."""
    places = F.sequence(F.lit(0), F.size(units) - 1)
    return F.filter(places, lambda i: (i == 0) | (key(F.get(units, i)) != key(F.get(units, i - 1))))


def _runs(words: Column, run: int) -> Column:
    """Every run of ``run`` words as a unit, or all words as one if they are fewer."""
    last = F.greatest(F.size(words) - run, F.lit(0))
    return _bind(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(
            F.sequence(F.lit(0), last), lambda i: _pack(F.xxhash64(*[F.get(h, i + j) for j in range(run)]), i)
        ),
    )


def _numbered(units: Column) -> Column:
    """Sorted units hashed anew, each with its occurrence number."""

    def number(starts: Column) -> Column:
        def equal_units(at: Column, n: Column) -> Column:
            end = F.coalesce(F.get(starts, n + 1), F.size(units))
            return F.transform(
                F.slice(units, at + 1, end - at), lambda u, times: _pack(F.xxhash64(_hash(u), times), _place(u))
            )

        return F.flatten(F.transform(starts, equal_units))

    return _bind(_starts(units, _hash), number)


def _codes(units: Column) -> Column:
    """One code for each slot, from sorted units, joined by spaces."""

    def code(at: Column) -> Column:
        a, b = F.get(units, at), F.get(units, at + 1)
        pair = (
            F.when(_place(a) < _place(b), F.xxhash64(_hash(a), _hash(b))).otherwise(F.xxhash64(_hash(b), _hash(a)))
        )
        hashed = F.when(_slot(a) == _slot(b), pair).otherwise(F.xxhash64(_hash(a)))
        return F.struct(_slot(a), F.hex(hashed.bitwiseAND(F.lit(0xFFFF))))

    slots = F.array(*[F.lit(s).cast("long") for s in range(-1 << SLOT_BITS - 1, 1 << SLOT_BITS - 1)])
    return _bind(
        F.map_from_entries(F.transform(_starts(units, _slot), code)),
        lambda held: F.array_join(F.transform(slots, lambda s: F.coalesce(held[s], F.lit(EMPTY))), " "),
    )


def fingerprint(text: Column, run: int = 3) -> Column:
    """The fingerprint of a text: 64 slots joined by spaces, each a hexadecimal number or ``-`` for an empty one.

    Words are separated by white space and taken as they are; ``run`` of them make a unit.  Texts with the same words in
    the same order have equal fingerprints.  A slot with a single unit hashes that one alone.  A null text, and one
    without words, has empty slots only.
    """
    whole = lambda words: _bind(F.sort_array(_runs(words, run)), lambda u: _bind(F.sort_array(_numbered(u)), _codes))
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    empty = " ".join([EMPTY] * (1 << SLOT_BITS))
    return _bind(words, lambda w: F.when(F.size(w) > 0, whole(w)).otherwise(F.lit(empty)))


def likeness(a: Column, b: Column) -> Column:
    """The share of slots, out of those that are not empty in both fingerprints, in which the two agree.

    1 for equal fingerprints, those of empty texts included.  Null if either is null.
    """
    slots = F.arrays_zip(F.split(a, " ").alias("a"), F.split(b, " ").alias("b"))
    held = F.filter(slots, lambda s: (s["a"] != EMPTY) | (s["b"] != EMPTY))
    share = _bind(held, lambda h: F.size(F.filter(h, lambda s: s["a"] == s["b"])) / F.size(h))
    return F.when(a == b, F.lit(1.0)).when(a != b, share)
