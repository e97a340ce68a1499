"""Document fingerprints from closed syncmers.

A run of ``k`` words is kept if, of the shorter runs of ``s`` words inside it,
the one with the smallest hash is the first or the last. Whether a run is kept
depends on its own words alone, so the same passage gives the same anchors in
whatever text it stands, and no stretch of ``k`` - ``s`` + 1 runs is without
one. The first and the last run of a text are kept too, so that every word is
in an anchor.

The fingerprint holds a link for every anchor: the hash of the anchor, of the
next one and of the distance between them. Texts share a link if both anchors
stand there equally far apart, and so share the words it spans. No anchor is
left out, so a short passage is found in texts of any length.

Only SQL functions are used, all within one row. Links are compared in sorted
order, so the work grows little faster than the texts.

Edge cases: a text of fewer than ``k`` words has one anchor, the whole of it;
null, empty and blank texts have an empty fingerprint, which is like another
empty one and unlike all others; equal texts have equal fingerprints; a passage
that is repeated counts as often as both texts have it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

K, S = 3, 1
#: The lowest bits of a link: how many words it spans (so ``k`` is below 256),
#: and one that is free to tell two texts apart.
SPAN_BITS = 9


#: Scripts that are written without spaces: Thai, Lao, Burmese and Khmer, then
#: Chinese and Japanese. Each of their characters is a word.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(rf"[^\x20\x09-\x0D{UNSPACED}]+|[{UNSPACED}]"), F.lit(0))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def anchors(text: Column, k: int = K, s: int = S) -> Column:
    """Hashes of the anchors of ``text``, in their order, null where a run isn't
    one. The place in the array is the word it begins with."""
    runs = k - s + 1
    inner = F.transform(words(text), lambda w: F.xxhash64(w))
    if s > 1:
        inner = F.transform(inner, lambda h, i: F.xxhash64(F.slice(inner, i + 1, s)))

    def closed(of: Column) -> Column:
        def keep(first: Column, i: Column) -> Column:
            run = [first, *(F.get(of, i + j) for j in range(1, runs))]
            at_edge = F.least(*run) == F.least(run[0], run[-1])
            at_end = (i == 0) | F.get(of, i + runs).isNull()
            return F.when(run[-1].isNotNull() & (at_edge | at_end), F.xxhash64(*run))

        return F.transform(of, keep)

    found = bound(inner, lambda of: F.when(F.size(of) < runs, F.array(F.xxhash64(of))).otherwise(closed(of)))
    return F.when(F.length(F.trim(F.coalesce(text, F.lit("")))) > 0, found).otherwise(F.array().cast("array<bigint>"))


def fingerprint(text: Column, k: int = K, s: int = S) -> Column:
    """The links of all anchors of ``text``, in their order, as integers."""
    placed = F.transform(anchors(text, k, s), lambda h, i: F.when(h.isNotNull(), F.struct(i.alias("at"), h.alias("hash"))))

    def links(of: Column) -> Column:
        def link(anchor: Column, i: Column) -> Column:
            following = F.get(of, i + 1)
            span = F.coalesce(following["at"] - anchor["at"], F.lit(k)).cast("long")
            high = F.xxhash64(anchor["hash"], following["hash"], span).bitwiseAND(F.lit(-1 << SPAN_BITS))
            return high + 2 * span

        return F.transform(of, link)

    return bound(F.array_compact(placed), links)


def digest(fingerprint: Column) -> Column:
    """A short text that is equal for equal fingerprints only."""
    return F.sha2(F.array_join(fingerprint.cast("array<string>"), ","), 256)


def likeness(a: Column, b: Column) -> Column:
    """The part that two texts share, from 0 to 1, by their fingerprints: the
    words that shared links span, of all words, counted on either side."""
    both = F.sort_array(F.concat(a, F.transform(b, lambda link: link + 1)))
    start = F.struct(*[F.lit(0).cast("long").alias(name) for name in ("link", "spare", "shared", "all")])

    def count(seen: Column, each: Column) -> Column:
        """In sorted order the links of ``a`` come before equal ones of ``b``,
        which use them up."""
        of_b, link = each.bitwiseAND(F.lit(1)), each.bitwiseAND(F.lit(-2))
        span = F.shiftright(each.bitwiseAND(F.lit((1 << SPAN_BITS) - 1)), 1)
        spare = F.when(seen["link"] == link, seen["spare"]).otherwise(F.lit(0).cast("long"))
        met = (of_b == 1) & (spare > 0)
        return F.struct(
            link.alias("link"), F.when(of_b == 0, spare + 1).when(met, spare - 1).otherwise(spare).alias("spare"),
            F.when(met, seen["shared"] + span).otherwise(seen["shared"]).alias("shared"), (seen["all"] + span).alias("all"),
        )

    share = lambda counted: F.when(counted["all"] == 0, F.lit(1.0)).otherwise(2 * counted["shared"] / counted["all"])
    return F.aggregate(both, start, count, share)
