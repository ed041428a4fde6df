"""Quality rules in DataFrame functions: repetition counts and an n-gram likelihood ratio.

The ratio compares how often hashed words and word pairs occur in trusted texts
and in the whole corpus. A document's score is the mean log ratio of its words
and pairs, so length does not matter; one fixed threshold decides for every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets that words and pairs share; with fewer, pairs hide each other's counts.
BUCKETS = 1 << 16
NOT_WORD = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """Words parted by ASCII white space; an empty array for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), NOT_WORD), lambda w: w != "")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once for each row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def count_repeated_words(docs: DataFrame, hashes: str, out: str, window: int = 3) -> DataFrame:
    """Add the number of words inside windows of ``window`` words that occur twice or more in a text.

    ``hashes`` names an array with a hash for each word. Windows are compared by
    the hash of their word hashes. One sort of numbers made of the hash's upper
    bits and the window's place puts equal windows side by side; whole hashes
    confirm. The places found, sorted, each cover up to ``window`` new words.
    """
    h, keys, line, span = F.col(hashes), F.col("_keys"), F.col("_line"), F.col("_span")
    place = lambda x: F.pmod(x, span).cast("int")

    def same(x, other):
        return (x.bitwiseXOR(other).between(F.lit(0), span - 1)
                & (F.get(keys, place(x)) == F.get(keys, place(other))))

    docs = docs.withColumn("_keys", F.transform(
        F.slice(h, 1, F.greatest(F.size(h) - window + 1, F.lit(0))),
        lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, window)])))
    docs = docs.withColumn("_span", F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(keys)))))
    docs = docs.withColumn("_line", F.when(
        F.size(F.array_distinct(keys)) < F.size(keys),
        F.sort_array(F.transform(keys, lambda x, i: x - F.pmod(x, span) + i))))
    docs = docs.withColumn("_at", F.sort_array(F.transform(
        F.filter(line, lambda x, i: same(x, F.get(line, i + 1)) | same(x, F.get(line, i - 1))), place)))
    fresh = F.transform("_at", lambda x, i: F.least(
        F.coalesce(F.get(F.col("_at"), i + 1) - x, F.lit(window)), F.lit(window)))
    total = F.coalesce(F.aggregate(fresh, F.lit(0), lambda a, x: a + x), F.lit(0))
    return docs.withColumn(out, total.cast("long")).drop("_keys", "_span", "_line", "_at")


def _bucket(h: Column) -> Column:
    return F.pmod(h, F.lit(BUCKETS)).cast("int")


def ngram_buckets(hashes: Column) -> Column:
    """Buckets of all words, then of all pairs of neighbours, from a hash for each word."""
    pairs = F.zip_with(F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0))), F.slice(hashes, 2, F.size(hashes)),
                       lambda a, b: _bucket(F.xxhash64(a, b)))
    return F.concat(F.transform(hashes, _bucket), pairs)


def word_weights(docs: DataFrame, trusted: Column, *, text: str = "text",
                 smoothing: float = 1.0) -> DataFrame:
    """One row: the log ratio of trusted to raw frequency for every bucket of words and pairs, as an array.

    Every word and pair of every text counts in the raw corpus, those of trusted texts also in the other.
    """
    hashed = docs.select(F.coalesce(trusted, F.lit(False)).alias("_trusted"), F.transform(
        words_of(F.col(text)), lambda w: F.xxhash64(w)).alias("_hashes"))
    words = hashed.select("_trusted", F.explode(ngram_buckets(F.col("_hashes"))).alias("bucket"))
    counts = (words.groupBy("bucket")
              .agg(F.count(F.lit(1)).alias("raw"), F.count_if("_trusted").alias("good")))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").alias("bucket"))
    full = every.join(counts, "bucket", "left").fillna(0)
    rows = full.agg(F.sort_array(F.collect_list(F.struct("bucket", "good", "raw"))).alias("rows"),
                    F.sum("good").alias("good"), F.sum("raw").alias("raw"))
    spread = smoothing * BUCKETS
    return rows.select(F.transform("rows", lambda x: (
        F.log((x["good"] + smoothing) / (F.col("good") + spread))
        - F.log((x["raw"] + smoothing) / (F.col("raw") + spread))).cast("float")).alias("weights"))


def judge_quality(docs: DataFrame, weights: DataFrame, *, text: str = "text",
                  threshold: float = -0.13) -> DataFrame:
    """``docs`` with word counts, repetition counts and a verdict for each text.

    Added: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under 50 words, or over half of them
    repeated), ``log_ratio`` (mean over the words and pairs; 0 without words) and
    ``kept``. Null texts count as empty and fail. Added columns replace columns
    of the same name.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
             "log_ratio", "kept")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in names]
    made = docs.select(*kept, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    made = made.withColumn("_hashes", F.transform(words_of(F.col("_text")), lambda w: F.xxhash64(w)))
    made = made.withColumn("_weights", weights.scalar())
    total = F.aggregate(ngram_buckets(F.col("_hashes")), F.lit(0.0), lambda a, b: a + F.get(F.col("_weights"), b))
    counted = count_repeated_words(made, "_hashes", "n_repeat_words").select(
        *kept, "n_repeat_words", F.size("_hashes").cast("long").alias("n_words"),
        F.length(F.regexp_replace("_text", NOT_WORD, "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        repeated_lines(F.col("_text")).alias("n_dup_lines"),
        (total / F.greatest(2 * F.size("_hashes") - 1, F.lit(1))).alias("log_ratio"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (counted.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= threshold)))
