"""Merkle fingerprints of documents, with DataFrame functions only.

A text is a tree: sections end at blank lines, paragraphs at line ends, and a
long paragraph is cut every 64 code points so that an edit touches only its
own piece.  Each piece has a digest, a section's digest covers those of its
pieces and the root covers the sections.  Equal roots mean equal texts;
otherwise the differing branches locate the edits.

The fingerprint string is ``root section:piece.piece... section:...``.  Null
counts as the empty text, which has one empty section.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIECE = r"[^\n]{1,63}\n|[^\n]{1,64}|\n"


def fingerprint(text) -> F.Column:
    """Fingerprint string of a text column."""
    pieces = lambda section: F.transform(
        F.regexp_extract_all(section, F.lit(PIECE), F.lit(0)), lambda p: F.substring(F.sha2(p, 256), 1, 12)
    )
    sections = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n\n", -1), lambda section: F.array_join(pieces(section), ".")
    )
    named = F.transform(sections, lambda s: F.concat(F.substring(F.sha2(s, 256), 1, 16), F.lit(":"), s))
    return F.concat_ws(" ", F.sha2(F.array_join(named, " "), 256), F.array_join(named, " "))


def pieces_of(mark) -> F.Column:
    """Digests of all pieces in a fingerprint, in text order."""
    return F.regexp_extract_all(mark, F.lit(r"(?<=[:.])[0-9a-f]{12}"), F.lit(0))


def likeness(a, b) -> F.Column:
    """Share of distinct pieces that two fingerprints have in common, 0 to 1; 1 only for equal texts."""
    mine, other = F.array_distinct(pieces_of(a)), F.array_distinct(pieces_of(b))
    total = F.size(mine) + F.size(other)
    shared = F.when(total > 0, 2 * F.size(F.array_intersect(mine, other)) / total).otherwise(F.lit(0.0))
    return F.when(a == b, F.lit(1.0)).otherwise(F.least(shared, F.lit(0.999999))).cast("double")


def differing_pieces(a, b) -> F.Column:
    """Positions, from 0, of the pieces of ``a`` that ``b`` lacks; sections found in ``b`` are skipped whole."""
    sections = lambda mark: F.slice(F.split(mark, " "), 2, F.size(F.split(mark, " ")))
    changed = F.flatten(F.transform(
        sections(a),
        lambda s: F.transform(pieces_of(s), lambda p: F.when(F.array_contains(sections(b), s), F.lit(None)).otherwise(p)),
    ))
    places = F.transform(changed, lambda p, i: F.when(p.isNotNull() & ~F.array_contains(pieces_of(b), p), i))
    return F.filter(places, lambda i: i.isNotNull())


def with_next(docs: DataFrame, key: str, value: str, to: str) -> DataFrame:
    """``docs`` with ``value`` of the next row by ascending ``key`` in ``to``; the last row gets the first one's.

    Rows are dealt into ranges that begin at keys of the table.  The row that
    begins a range is also sent to the range before, so each range is sorted
    on its own.  Rows without a key come first.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(
        F.min(key), F.percentile_approx(key, [k / parts for k in range(1, parts)] or [0.5], 10 * parts)
    ).first()
    begins = sorted({cuts[0], *(cuts[1] or [])} - {None})
    levels = [2**k for k in reversed(range(max(1, len(begins)).bit_length()))]
    edges = F.array(*map(F.lit, begins)) if begins else F.array().cast("array<bigint>")
    # Binary search for the last range that begins at or before the key.
    place = F.aggregate(F.array(*map(F.lit, levels)), F.lit(0), lambda at, step: F.when(
        (at + step <= len(begins)) & (F.try_element_at(edges, at + step) <= F.col(key)), at + step).otherwise(at))
    last = max(len(begins), 1)
    placed = docs.withColumn("_range", F.greatest(place, F.lit(1)))
    begun = F.try_element_at(edges, F.col("_range")) == F.col(key)
    before = F.when(F.col("_range") == 1, F.lit(last)).otherwise(F.col("_range") - 1)
    copies = F.array(F.struct(F.col("_range").alias("range"), F.lit(False).alias("copy")),
                     F.struct(before.alias("range"), F.lit(True).alias("copy")))
    dealt = placed.withColumn("_at", F.explode(F.when(begun, copies).otherwise(F.slice(copies, 1, 1))))
    order = Window.partitionBy(F.col("_at.range")).orderBy(F.col("_at.copy"), F.col(key))
    return dealt.withColumn(to, F.lead(value).over(order)).where(~F.col("_at.copy")).drop("_at", "_range")


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text, the next one and an edit of it, and measure how alike they are.

    The edit replaces the last half of a text's code points by the first as
    many of the next document.  Returns ``key, n_chars, edited, fingerprint,
    edited_fingerprint, near_edited, near_next``.
    """
    marked = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("_text")).withColumn("_mark", fingerprint(F.col("_text")))
    pairs = with_next(marked.withColumn("_both", F.struct("_text", "_mark")).drop("_text", "_mark"), key, "_both", "_next")
    own, n = F.col("_both._text"), F.char_length("_both._text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring(own, F.lit(1), n - half), F.substring(F.col("_next._text"), F.lit(1), half))
    rows = pairs.select(key, n.cast("long").alias("n_chars"), edited.alias("edited"),
                        F.col("_both._mark").alias("fingerprint"), F.col("_next._mark").alias("_next_mark"))
    rows = rows.withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return rows.select(
        key, "n_chars", "edited", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("_next_mark")).alias("near_next"),
    )
