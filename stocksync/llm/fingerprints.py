"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Every paragraph hashes to a wide vector, and a document's fingerprint is the
sum of them, each lane modulo a power of two.  Paragraphs can thus be added or
taken away without reading the rest, and their order doesn't matter.  The
first lanes come from SHA-256 and settle equality.  The others count, per bit,
the hashes of stretches of eight words in which that bit is set; how far two
such vectors lie apart tells how much two texts have in common.  A stretch
starts at every word that has seven more after it in its paragraph, so a word
put in or left out changes only the stretches around it.  A shorter paragraph
is one stretch.

Only Spark's own functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXACT_LANES = 4
EXACT_BITS = 60
LIKENESS_LANES = 64
LIKENESS_BITS = 32
STRETCH_WORDS = 8
# Bits are counted in bytes, eight to a number, over so few hashes that the number's sign stays free.
_RUN = 127
_LOW_BITS = 0x0101010101010101


def with_lanes(docs: DataFrame, text: str, lanes: str) -> DataFrame:
    """Add the fingerprint of column ``text`` as an array: exact lanes, stretches counted, bits counted.

    A null text counts as an empty one, which is a single empty paragraph.
    """
    zero, content = F.lit(0).cast("bigint"), F.coalesce(text, F.lit(""))

    def exact(lane: int) -> Column:
        return F.aggregate("_digests", zero, lambda total, digest: F.pmod(
            total + F.conv(F.substring(digest, 1 + 15 * lane, 15), 16, 10).cast("bigint"), F.lit(1 << EXACT_BITS)
        ))

    def stretches(words: Column) -> Column:
        # Past the end of a short paragraph there are nulls, which the hash leaves out.
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - STRETCH_WORDS, F.lit(0)))
        return F.transform(starts, lambda at: F.xxhash64(*[F.get(words, at + i) for i in range(STRETCH_WORDS)]))

    def count_in_bytes(run: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(7)), lambda low: F.aggregate(
            run, zero, lambda total, h: total + F.call_function("shiftright", h, low).bitwiseAND(F.lit(_LOW_BITS))
        ))

    def count_bits(runs: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(LIKENESS_LANES - 1)), lambda bit: F.aggregate(
            runs, zero, lambda total, run: total + F.call_function("shiftright", F.get(run, bit % 8), bit - bit % 8).bitwiseAND(F.lit(255))
        ))

    paragraphs = F.split(content, "\n")
    words = F.transform(paragraphs, lambda p: F.transform(F.regexp_extract_all(p, F.lit("[^ ]++"), F.lit(0)), lambda word: F.xxhash64(word)))
    # Columns of their own, so that they aren't computed again for every lane.
    hashed = docs.withColumns({
        "_digests": F.transform(paragraphs, lambda paragraph: F.sha2(paragraph, 256)),
        "_hashes": F.flatten(F.transform(F.filter(words, lambda w: F.size(w) > 0), stretches)),
    })
    runs = F.transform(F.sequence(F.lit(0), F.floor(F.size("_hashes") / _RUN).cast("int")), lambda run: F.slice("_hashes", run * _RUN + 1, _RUN))
    # As the only element of an array, the runs' counts are computed once for all bits.
    bits = F.flatten(F.transform(F.array(F.transform(runs, count_in_bytes)), count_bits))
    parts = F.array(*[exact(lane) for lane in range(EXACT_LANES)]), F.array(F.size("_hashes").cast("bigint")), bits
    return hashed.withColumn(lanes, F.concat(*parts)).drop("_digests", "_hashes")


def _by_lane(lane: Column, exact: int, likeness: int) -> Column:
    return F.when(lane < EXACT_LANES, F.lit(exact)).otherwise(F.lit(likeness))


def combine_lanes(one: Column, other: Column, sign: int = 1) -> Column:
    """Lanes of both texts' paragraphs together, or with ``sign`` -1 of one without the other's."""
    return F.transform(
        F.arrays_zip(one.alias("a"), other.alias("b")),
        lambda x, lane: F.pmod(x["a"] + sign * x["b"], _by_lane(lane, 1 << EXACT_BITS, 1 << LIKENESS_BITS)),
    )


def fingerprint_text(lanes: Column) -> Column:
    """The lanes in hexadecimal, each at full width."""
    digits = F.transform(lanes, lambda x, lane: F.lower(F.lpad(F.hex(x), _by_lane(lane, EXACT_BITS // 4, LIKENESS_BITS // 4), F.lit("0"))))
    return F.array_join(digits, "")


def _signed(lanes: Column) -> Column:
    """Per bit, stretches with it set less those without; different stretches cancel out on average."""
    count = F.element_at(lanes, EXACT_LANES + 1)
    return F.transform(F.slice(lanes, EXACT_LANES + 2, LIKENESS_LANES), lambda x: (2 * x - count).cast("double"))


def likeness(one: Column, other: Column) -> Column:
    """How much two fingerprints have in common, from 0 (nothing) to 1 (all of it)."""
    pairs = F.arrays_zip(_signed(one).alias("a"), _signed(other).alias("b"))
    product = F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x["a"] * x["b"])
    norms = F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x["a"] * x["a"] + x["b"] * x["b"])
    near = F.greatest(F.lit(0.0), F.least(F.lit(1.0), 2 * product / F.nullif(norms, F.lit(0.0))))
    return F.when(one == other, 1.0).otherwise(F.coalesce(near, F.lit(0.0)))


def with_next_document(docs: DataFrame) -> DataFrame:
    """Each document (doc_id, text, lanes) with the text and lanes of the next by descending ``doc_id``.

    The last one is followed by the first.  Ids are cut into many ranges of
    similar size, and the first document of each range is also dealt to the
    range before it, so that no task needs more than one range.  Rows that
    share an id follow each other by text; nulls in ``doc_id`` come last.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 20 * ranges)).first()[0]
    bounds = sorted(set(bounds or []))
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    edges = F.lit(bounds) if bounds else F.array().cast("array<bigint>")
    # Binary search for the number of bounds below the id.
    own = F.aggregate(
        F.lit(steps or [1]), F.lit(0),
        lambda low, step: F.when(F.get(edges, low + step - 1) < F.col("doc_id"), low + step).otherwise(low),
    )
    heads = docs.groupBy(own.alias("range")).agg(F.max("doc_id").alias("head"))
    around = Window.orderBy("range")
    top = Window.partitionBy()
    # At most one row per range.
    heads = heads.select("head", F.coalesce(F.lead("range").over(around), F.min("range").over(top)).alias("also_in"))
    placed = (
        docs.join(F.broadcast(heads), docs["doc_id"].eqNullSafe(heads["head"]), "left")
        .withColumn("range", own)
        .withColumn("place", F.explode(F.filter(F.array(
            F.struct(F.col("range"), F.lit(False).alias("guest")),
            F.when(F.col("also_in").isNotNull(), F.struct(F.col("also_in").alias("range"), F.lit(True).alias("guest"))),
        ), lambda p: p.isNotNull())))
    )
    order = Window.partitionBy("place.range").orderBy("place.guest", F.desc("doc_id"), "text")
    return placed.select(
        "doc_id", "text", "lanes", F.lead("text").over(order).alias("next_text"), F.lead("lanes").over(order).alias("next_lanes"), "place.guest"
    ).where("NOT guest").drop("guest")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the same text with its second half taken from the next document.

    Returns the fingerprints of both with the edited text's SHA-256 and two
    likenesses: to the edited text, and to the next document.  Null texts count
    as empty; a table of one document has itself for a neighbour; other columns
    are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    paired = with_next_document(with_lanes(texts, "text", "lanes"))
    both = paired.select("doc_id", n.cast("bigint").alias("n_chars"), "lanes", "next_lanes", edited.alias("edited"))
    return with_lanes(both, "edited", "edited_lanes").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_text(F.col("lanes")).alias("fingerprint"),
        fingerprint_text(F.col("edited_lanes")).alias("edited_fingerprint"),
        likeness(F.col("lanes"), F.col("edited_lanes")).alias("near_edited"),
        likeness(F.col("lanes"), F.col("next_lanes")).alias("near_next"),
    )
