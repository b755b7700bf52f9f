"""Document fingerprints that ignore paragraph order and support incremental updates.

A fingerprint is a homomorphic multiset hash (Bellare and Micciancio, Eurocrypt 1997). Each
paragraph (non-empty line) is hashed to a wide vector of integer lanes, and the vectors are summed
element-wise modulo 2**32. Inserting a paragraph adds its vector and deleting subtracts it.

A paragraph's lanes are signed 16-bit integers, so the sum is also a random projection of the
paragraph counts, from which :func:`tanimoto_similarity` estimates the overlap between two texts.
Accidental collisions are negligible, but the hash is not designed to resist adversarial input.

The implementation uses only built-in Spark expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    array_repeat,
    col,
    concat,
    greatest,
    lit,
    lower,
    lpad,
    nvl,
    sha2,
    shiftleft,
    shiftright,
    split,
    substr,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from cardrisk.llm.columns import let

LANES = 128

_LANE_BITS = 32
_PARAGRAPH_BITS = 16


def with_fingerprints(documents: DataFrame, num_lanes: int = LANES) -> DataFrame:
    """Add a ``fingerprint`` array of ``num_lanes`` integers to every row, including duplicates.

    Null texts and texts without paragraphs get an all-zero fingerprint.
    """
    return documents.withColumn("fingerprint", fingerprint(col("text"), num_lanes))


def fingerprint(text: Column, num_lanes: int = LANES) -> Column:
    """Compute the fingerprint of a text column."""
    return insert_paragraphs(array_repeat(lit(0), num_lanes), text)


def insert_paragraphs(base_fingerprint: Column, text: Column) -> Column:
    """Return the fingerprint after inserting the paragraphs of ``text`` at any position."""
    return _add_vectors(base_fingerprint, text, sign=1)


def delete_paragraphs(base_fingerprint: Column, text: Column) -> Column:
    """Return the fingerprint after deleting the paragraphs of ``text``."""
    return _add_vectors(base_fingerprint, text, sign=-1)


def replace_range(
    base_fingerprint: Column,
    text: Column,
    start: Column,
    end: Column,
    replacement: Column,
) -> Column:
    """Return the fingerprint after replacing the code points in ``[start, end)``.

    ``base_fingerprint`` must be the fingerprint of ``text``, and ``0 <= start <= end``. Only the
    affected paragraphs are rehashed.
    """
    text, replacement = nvl(text, lit("")), nvl(replacement, lit(""))

    def apply_edit(prefix: Column, suffix: Column) -> Column:
        old_text = concat(prefix, substr(text, start + 1, end - start), suffix)
        new_text = concat(prefix, replacement, suffix)
        return insert_paragraphs(
            delete_paragraphs(base_fingerprint, old_text), new_text
        )

    return let(
        apply_edit,
        substring_index(F.left(text, start), "\n", -1),
        substring_index(substr(text, end + 1), "\n", 1),
    )


def tanimoto_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs (0 to 1) that two texts share from their fingerprints.

    This is the Tanimoto coefficient of the vectors. It is exactly 1 for equal fingerprints, and
    its standard error is at most about ``0.6 / sqrt(num_lanes)``.
    """

    def compute_similarity(a: Column, b: Column) -> Column:
        dot_product = _array_sum(zip_with(a, b, lambda x, y: x * y))
        squared_distance = _array_sum(zip_with(a, b, lambda x, y: (x - y) * (x - y)))
        return let(_similarity_ratio, greatest(dot_product, lit(0.0)), squared_distance)

    return let(
        compute_similarity, left.cast("array<double>"), right.cast("array<double>")
    )


def to_hex(lanes: Column) -> Column:
    """Format a fingerprint as a hex string with eight digits per lane."""
    unsigned = transform(
        lanes, lambda lane: lane.cast("long").bitwiseAND(2**_LANE_BITS - 1)
    )
    hex_lanes = transform(
        unsigned, lambda lane: lpad(F.hex(lane), _LANE_BITS // 4, "0")
    )
    return lower(array_join(hex_lanes, ""))


def _add_vectors(base_fingerprint: Column, text: Column, sign: int) -> Column:
    def add_digest(acc: Column, digest: Column) -> Column:
        def update_lane(value: Column, index: Column) -> Column:
            return value + sign * shiftright(
                xxhash64(index, digest), 64 - _PARAGRAPH_BITS
            )

        return transform(acc, update_lane)

    paragraphs = array_remove(split(nvl(text, lit("")), "\n"), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))
    return transform(
        aggregate(digests, base_fingerprint.cast("array<long>"), add_digest),
        _wrap_to_int32,
    )


def _wrap_to_int32(value: Column) -> Column:
    return shiftright(shiftleft(value, 64 - _LANE_BITS), 64 - _LANE_BITS).cast("int")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _similarity_ratio(shared: Column, apart: Column) -> Column:
    return when(apart == 0, 1.0).otherwise(shared / (shared + apart))
