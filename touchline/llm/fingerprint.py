"""Document fingerprints: a hash tree over sections, paragraphs and phrases.

Blank lines part sections, line ends part paragraphs, and every word of a
paragraph begins a phrase: itself and up to three words that follow it there.
Phrases overlap, so that an edit changes only those that hold it. In scripts
without spaces every character is a word.

Equal roots mean equal texts; where roots differ, the differing branches locate
the edits, and the share of common phrases tells how alike two texts are. NULL
counts as an empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNSPACED = r"\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF\u3005-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
WORDS = rf"(?:[{UNSPACED}]|[^\s{UNSPACED}]++)\s*+|\s++"


def tree(text: Column) -> Column:
    """Sections of paragraphs of leaves: the digests of the phrases in their order, spaces included."""
    def leaves(words: Column) -> Column:
        return F.transform(words, lambda word, i: F.sha2(F.concat_ws("", word, *[F.get(words, i + k) for k in (1, 2, 3)]), 256))

    def section(part: Column) -> Column:
        words = F.transform(F.split(part, "\n", -1), lambda p: F.regexp_extract_all(p, F.lit(WORDS), F.lit(0)))
        return F.transform(words, leaves)

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n", -1), section)


def _digest(parts: Column) -> Column:
    return F.sha2(F.concat_ws(",", parts), 256)


def root(branches: Column) -> Column:
    """Digest of a tree's section digests, each made from its paragraphs' digests, and these from their leaves."""
    return _digest(F.transform(branches, lambda section: _digest(F.transform(section, _digest))))


def phrases(branches: Column) -> Column:
    """Distinct leaves of a tree, shortened to 64 bits."""
    return F.array_distinct(F.transform(F.flatten(F.flatten(branches)), lambda leaf: F.xxhash64(leaf)))


def likeness(one: Column, other: Column) -> Column:
    """Twice the common leaves over all leaves; 1 for two texts without words."""
    both = F.size(one) + F.size(other)
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(one, other)) / both)


def changed_paragraphs(before: Column, after: Column) -> Column:
    """Positions (section, paragraph from 0) whose digest differs between two texts."""
    def sections(text: Column) -> Column:
        return F.transform(tree(text), lambda section: F.transform(section, _digest))

    compared = F.zip_with(sections(before), sections(after), lambda a, b: F.when(
        a.eqNullSafe(b), F.array().cast("array<int>")).otherwise(F.filter(
            F.transform(F.zip_with(F.coalesce(a, F.array().cast("array<string>")), F.coalesce(b, F.array().cast("array<string>")),
                                   lambda x, y: ~x.eqNullSafe(y)), lambda d, i: F.when(d, i)), lambda i: i.isNotNull())))
    return F.flatten(F.transform(compared, lambda found, s: F.transform(found, lambda p: F.struct(s.alias("section"), p.alias("paragraph")))))


def with_next(docs: DataFrame, buckets: int = 500) -> DataFrame:
    """doc_id, text and next_text: the text of the next doc_id, after the last the first.

    Ranges of doc_id are sorted apart from each other; the first row of a range is
    also sent to the range before it, so that the rows move once.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / buckets for i in range(buckets)], 10 * buckets)).first()[0] or [0]
    cuts = sorted(set(cuts))
    at = F.greatest(F.lit(1), F.size(F.filter(F.lit(cuts), lambda c: c <= F.col("doc_id"))))
    place = lambda bucket, extra, last: F.struct(bucket.alias("bucket"), F.lit(extra).alias("extra"), F.lit(last).alias("last"))
    places = F.array(
        place(F.col("at"), False, False),
        F.when(F.col("doc_id").isin(cuts[1:]), place(F.col("at") - 1, True, False)),
        F.when(F.col("doc_id") == cuts[0], place(F.lit(len(cuts)), True, True)),
    )
    rows = docs.withColumn("at", at).select("doc_id", "text", F.inline(F.filter(places, lambda p: p.isNotNull())))
    order = Window.partitionBy("bucket").orderBy("last", "doc_id", "extra", "text")
    return rows.withColumn("next_text", F.lead("text").over(order)).filter("not extra").select(
        "doc_id", "text", F.coalesce("next_text", "text").alias("next_text"))


def compare_with_edit(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of a copy whose last quarter comes from
    the next document, with the likeness to that copy and to the next document."""
    n, quarter = F.char_length("text"), F.floor(F.char_length("text") / 4).cast("int")
    edited = with_next(docs).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), (n - quarter).cast("int")), F.substring("next_text", F.lit(1), quarter)))
    trees = edited.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        tree(F.col("text")).alias("own"), tree(F.col("edited")).alias("changed"), tree(F.col("next_text")).alias("following"))
    leaves = trees.select(
        "doc_id", "n_chars", "edited_sha256", root(F.col("own")).alias("fingerprint"), root(F.col("changed")).alias("edited_fingerprint"),
        phrases(F.col("own")).alias("own"), phrases(F.col("changed")).alias("changed"), phrases(F.col("following")).alias("following"))
    return leaves.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("following")).alias("near_next"))
