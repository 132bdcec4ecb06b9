"""Bottom-k sketches of documents.

A text's sketch holds the ``SIZE`` smallest distinct hashes of its word
shingles. Sketches of parts merge into the sketch of the whole (but for the
shingles across the seam), and two of them estimate the resemblance of their
texts, how far one holds the other, and how many distinct shingles a text has.
All of it is built from column functions, so it runs inside Spark's own
operators.

Defined results: null, empty and blank texts have an empty sketch; a text
shorter than a shingle is hashed whole; two empty sketches are alike (1), an
empty and a full one are not (0); equal texts have equal sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 64
SHINGLE_WORDS = 5


def sketch(text: Column, size: int = SIZE, shingle: int = SHINGLE_WORDS) -> Column:
    """The smallest shingle hashes of a text, ascending.

    The list of words is bound by an outer ``transform``, so that the text is
    split once and not again for each shingle."""
    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - shingle, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(shingle)]))

    split = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\s]+"), "")
    found = F.transform(F.array(split), lambda words: F.when(F.size(words) > 0, smallest(hashes(words), size))
                        .otherwise(F.array().cast("array<bigint>")))
    return F.get(found, 0)


def smallest(hashes: Column, size: int = SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """Sketch of the shingles of both."""
    return smallest(F.concat(a, b), size)


def shared(a: Column, b: Column, size: int) -> tuple[Column, Column]:
    """Sizes of the joint sketch and of its part that both have."""
    both = merged(a, b, size)
    return F.size(both), F.size(F.array_intersect(F.array_intersect(both, a), b))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among those of either text."""
    whole, common = shared(a, b, size)
    return F.when(whole == 0, F.lit(1.0)).otherwise(common / whole)


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles (exact below the sketch size)."""
    share = (F.element_at(a, size).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too."""
    common = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def printed(a: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, joined by dots."""
    return F.lower(F.array_join(F.transform(a, F.hex), "."))


def version_likeness(versions: DataFrame) -> DataFrame:
    """Compare the sketches of ``text``, ``edited`` and ``following`` in each row:
    adds ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``."""
    made = versions.withColumns({"own": sketch(F.col("text")), "other": sketch(F.col("edited")),
                                 "third": sketch(F.col("following"))})
    return made.withColumns({
        "fingerprint": printed(F.col("own")), "edited_fingerprint": printed(F.col("other")),
        "near_edited": resemblance(F.col("own"), F.col("other")),
        "near_next": resemblance(F.col("own"), F.col("third"))}).drop("own", "other", "third")
