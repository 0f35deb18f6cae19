"""Group the spelling variants of a corpus: words one letter apart, of which one is much more common.

Words are compared by PartEnum signatures.  The letters of a word are a multiset, and so a binary
vector; replacing a letter changes two of its places, inserting or deleting one changes one.
The alphabet is dealt into parts, and a signature holds the letters of some of them: of four parts, two
are always free of two changes, and of two parts, one of a single change.  One edit also leaves the first or the
last letters alone, so each signature is made once with either end, and with the length that both words must
agree on.  Words that share a signature are compared by their edit distance.

A word's form is its most common neighbour, if that is LEAST_RATIO times as common; following forms leads to
the root of the group.

Defined results: a NULL or blank text has no words; equal rows count each; a NULL id is written as an empty
one where it decides on a deletion; an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.rows import stored
from shoplake.llm.textarrays import passes, small_batches
from shoplake.sources.tables import read_table

LEAST_LETTERS = 6
LEAST_COUNT = 5
LEAST_RATIO = 5
SLIP_EVERY = 199  # one run in so many loses a letter
END_LETTERS = LEAST_LETTERS // 2
# By falling frequency in western European text, so that dealing them out makes parts of like weight.
LETTERS = "eantirosludcmpghbvfyqzwkxj" + "".join(map(chr, range(0xC0, 0x100)))
# (1 when the words differ in length, parts, parts in a signature)
SCHEMES = ((0, 4, 2), (1, 2, 1))

_RUN = re.compile("[a-zÀ-ÿ]+")
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def slipped(word: str, doc_id: str, every: int) -> str:
    """``word``, or what is left when a hash of the document and the word takes out a letter."""
    h = zlib.crc32(f"{doc_id}:{word}".encode())
    if every and h % every == 0:
        at = h % len(word)
        return word[:at] + word[at + 1:]
    return word


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, slip_every: int = SLIP_EVERY) -> DataFrame:
    """(word, n) over all documents, with a letter missing from one run in ``slip_every`` (0: from none)."""
    def count(batches):
        for batch in batches:
            found, ids = Counter(), batch.column(0).to_pylist()
            for texts in passes(batch.column(1)):
                data = texts.data.tobytes().translate(_LOWER)
                for row, (begin, end) in enumerate(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()), texts.first_row):
                    doc_id = "" if ids[row] is None else str(ids[row])
                    for word, n in Counter(_RUN.findall(data[begin:end].decode())).items():
                        if len(word) >= least_letters:
                            found[slipped(word, doc_id, slip_every)] += n
            kept = {w: n for w, n in found.items() if len(w) >= least_letters}
            yield pa.RecordBatch.from_arrays([pa.array(list(kept), pa.string()), pa.array(list(kept.values()), pa.int64())], ["word", "n"])

    small_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def signatures(word: Column) -> Column:
    """Hashes of which two words one edit apart share at least one."""
    letters = F.array_join(F.array_sort(F.split(word, "")), "")
    length = F.length(word)
    made = []
    for differ, parts, kept in SCHEMES:
        for chosen in combinations(range(parts), kept):
            others = "".join(c for i, c in enumerate(LETTERS) if i % parts not in chosen)
            left = F.translate(letters, others, "")
            # Words that differ in length meet at the length of the shorter one.
            for shorter in range(differ + 1):
                for side, end in enumerate((F.substring(word, 1, END_LETTERS), F.substring(word, -END_LETTERS, END_LETTERS))):
                    made.append(F.xxhash64(F.lit(f"{differ} {chosen} {side}"), length - shorter, end, left))
    return F.array(*made)


def near_words(words: DataFrame) -> DataFrame:
    """(a, b), a < b, for all words that differ by one inserted, deleted or replaced letter.

    The join is a merge join by hint: Spark estimates the signatures by the size of the words' files, which is
    many times too small, and would send them all through the driver to broadcast them.
    """
    signed = words.select("word", F.explode(signatures(F.col("word"))).alias("signature"))
    a, b = signed.withColumnRenamed("word", "a"), signed.withColumnRenamed("word", "b")
    return a.join(b.hint("merge"), "signature").filter("a < b AND levenshtein(a, b, 1) = 1").select("a", "b").distinct()


def spelling_groups(counts: DataFrame, least_count: int = LEAST_COUNT, least_ratio: int = LEAST_RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of ``counts`` (word, n) with at least ``least_count`` occurrences.

    Words need LEAST_LETTERS letters or more, ``least_ratio`` must be at least 2."""
    words = stored(counts.filter(F.col("n") >= least_count), "words")
    pairs = stored(near_words(words), "near-words")
    # Words in files are small enough for a broadcast long after they are too many for the driver, hence the hints.
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near").join(words.toDF("near", "near_n").hint("merge"), "near")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= F.col("n") * least_ratio
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n"))
    found = stored(found, "forms")
    roots = found.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Counts at least double from form to form, so 63 steps lead to every root; each round doubles the steps taken.
    before = None
    while (state := roots.agg(F.bit_xor(F.xxhash64("word", "root"))).first()) != before:
        before = state
        onward = roots.toDF("root", "next")
        roots = stored(roots.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants_query(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents, each with its more common variant and the root of its group."""
    return spelling_groups(word_counts(read_table(spark, folder, "documents")))
