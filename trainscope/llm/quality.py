"""Quality rules: reject documents that read less like trusted text than like the raw corpus.

Every document has word n-grams, hashed into a fixed number of buckets. The share of each
bucket in all n-grams of trusted documents, against its share in the whole corpus, gives the
bucket a log-likelihood ratio. A document's score is the mean ratio over its n-grams, so long
and short texts compare. The threshold lies well below the scores of trusted documents that the
ratios were not computed from.

A mean hides a few insults in otherwise ordinary prose. Toxic texts are therefore told by single
words: those that significantly more toxic than trusted documents hold. The weights of the
different ones in a document are summed, not averaged, and the limit on the sum is the one that
best parts toxic from trusted documents which the words were not taken from.

A few plain counts per document come with it; they reject very short texts and texts that
mostly repeat themselves. Everything is Spark expressions over one row at a time: only
the counts of buckets and words are shuffled, and the weights travel as constants.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
SPACE = "\\x20\\x09-\\x0D"
SYMBOLS = "#*$%&|<>"
MOST_TRUSTED = 50_000
# A score is too low when it lies this many times as far below the median of trusted documents
# as their lowest hundredth does.
MARGIN = 2.5
# One in so many trusted documents sets the threshold, the others the ratios.
HELD_OUT = 4
# Counts that every bucket gets beside its own, so that rare n-grams weigh next to nothing.
PRIOR = 5
# A word tells toxic documents only if its log-likelihood ratio against an equal share in toxic and
# trusted documents is this high; by chance, about one word in 100,000 gets there.
EVIDENCE = 10


def words(text: Column) -> Column:
    """The words of a text, parted by ASCII white space; none for a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))


def word_bucket(word_hash: Column) -> Column:
    return F.pmod(word_hash, F.lit(BUCKETS)).cast("int")


def pair_buckets(hashes: str) -> Column:
    """Buckets of all pairs of neighbouring words, from the words' hashes."""
    return F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0))),
        lambda h, i: word_bucket(F.xxhash64(h, F.get(hashes, i + 1))),
    )


def ngram_buckets(hashes: str) -> Column:
    """Buckets of all words and all pairs of neighbouring words, from the words' hashes."""
    return F.concat(F.transform(hashes, word_bucket), pair_buckets(hashes))


def with_hashes(df: DataFrame, text_column: str) -> DataFrame:
    """One hash per word, beside the row as `row` and its text."""
    rows = df.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    return rows.withColumn("words", words(F.col("text"))).withColumn(
        "hashes", F.transform("words", lambda w: F.xxhash64(w))
    )


def bucket_weights(documents: DataFrame, trusted: DataFrame, text_column: str, id_column: str) -> Column:
    """The log-likelihood ratio of every bucket, as an array constant."""
    marked = documents.select(id_column, text_column).join(F.broadcast(trusted), id_column, "left")
    # Spark compiles only generators that take plain columns. An outer one it is, because Spark puts a filter on
    # the column before the other kind, which would compute the word hashes anew for every word.
    grams = (
        with_hashes(marked, text_column)
        .select(F.col("row.trusted").isNotNull().cast("int").alias("trusted"), ngram_buckets("hashes").alias("buckets"))
        .select("trusted", F.explode_outer("buckets").alias("bucket"))
        .where(F.col("bucket").isNotNull())
    )
    # One row per bucket: bounded by the number of buckets.
    counted = grams.groupBy("bucket").agg(F.count("*"), F.sum("trusted")).collect()
    counts = {bucket: (every, good) for bucket, every, good in counted}
    share = sum(good for _, good in counts.values()) / max(1, sum(every for every, _ in counts.values()))
    weights = [0.0] * BUCKETS
    for bucket, (every, good) in counts.items():
        weights[bucket] = math.log((good + PRIOR) / (every * share + PRIOR))
    return F.split(F.lit(",".join(f"{w:.4f}" for w in weights)), ",").cast("array<double>")


def score(hashes: str, weights: Column) -> Column:
    """The mean weight of a document's n-grams; 0 without words."""
    of_words = F.aggregate(hashes, F.lit(0.0), lambda s, h: s + F.get(weights, word_bucket(h)))
    total = F.aggregate(pair_buckets(hashes), of_words, lambda s, b: s + F.get(weights, b))
    return total / F.greatest(2 * F.size(hashes) - 1, F.lit(1))


def toxic_words(known: DataFrame, text_column: str) -> dict[int, float]:
    """The weight of every word, by its hash, that tells toxic documents from trusted ones.

    `known` has a row per document and whether it is `toxic` (0 or 1). Each document counts once for a
    word, however often it repeats it."""
    toxic, every = known.agg(F.sum("toxic"), F.count("*")).first()
    if not toxic or toxic == every:
        return {}
    trusted = every - toxic
    held = with_hashes(known, text_column).select("row.toxic", F.explode(F.array_distinct("hashes")).alias("word"))
    counts = held.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    good = F.col("n") - F.col("bad")

    def gain(part: Column, expected: Column) -> Column:
        return F.when(part > 0, part * F.log(part / expected)).otherwise(0.0)

    share = F.col("n") / every
    evidence = (
        gain(F.col("bad"), toxic * share)
        + gain(good, trusted * share)
        + gain(toxic - F.col("bad"), toxic * (1 - share))
        + gain(trusted - good, trusted * (1 - share))
    )
    telling = counts.where((F.col("bad") > toxic * share) & (evidence >= EVIDENCE))
    return {
        word: math.log((bad + 0.5) / (toxic + 1)) - math.log((n - bad + 0.5) / (trusted + 1))
        for word, bad, n in telling.collect()
    }


def toxic_hashes(hashes: str, weights: dict[int, float]) -> Column:
    """The different toxic words in a document, by their hashes."""
    if not weights:
        return F.array().cast("array<bigint>")
    return F.array_intersect(hashes, F.split(F.lit(",".join(map(str, weights))), ",").cast("array<bigint>"))


def toxicity(found: str, weights: dict[int, float]) -> Column:
    """The summed weights of the toxic words found in a document (see `toxic_hashes`)."""
    if not weights:
        return F.lit(0.0)
    listed = F.split(F.lit(",".join(map(str, weights))), ",").cast("array<bigint>")
    values = F.split(F.lit(",".join(f"{w:.4f}" for w in weights.values())), ",").cast("array<double>")
    total = F.aggregate(
        found,
        F.lit(0.0),
        lambda total, word: total + F.get(values, (F.array_position(listed, word) - 1).cast("int")),
    )
    # Used twice, the words found stay a column of their own, for which Spark compiles the search.
    return F.when(F.size(found) > 0, total).otherwise(0.0)


def most_toxicity(scores: list[tuple[int, float]]) -> float:
    """The toxicity above which the share of toxic documents exceeds that of trusted ones by most;
    infinite if it never does. `scores` has whether a document is toxic (0 or 1), and its toxicity."""
    sizes = Counter(toxic for toxic, _ in scores)
    above: Counter[int] = Counter()
    best, found, last = 0.0, math.inf, math.inf
    for toxic, value in sorted(scores, key=lambda s: -s[1]):
        lead = above[1] / max(1, sizes[1]) - above[0] / max(1, sizes[0])
        if value < last and lead > best:
            best, found = lead, value
        above[toxic] += 1
        last = value
    return found


def window_hashes(hashes: str) -> Column:
    """The hash of every window of three words."""
    return F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
        lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)),
    )


def marked_windows(windows: str, bits: str) -> Column:
    """Every window as one integer, its hash in the high bits and its position in the low ones. Sorted, equal
    windows stand side by side. Most texts repeat no window; they get none, which saves the sorting."""
    marked = F.transform(windows, lambda h, i: F.call_function("shiftleft", h, F.col(bits)).bitwiseOR(i.cast("long")))
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(repeats, F.sort_array(marked)).otherwise(F.array().cast("array<bigint>"))


def repeated_positions(marked: str, bits: str) -> Column:
    """Positions of the windows that occur more than once, in text order."""

    def content(x: Column) -> Column:
        return F.call_function("shiftright", x, F.col(bits))

    again = F.filter(
        marked,
        lambda x, i: (content(x) == content(F.get(marked, i + 1)))
        | ((i > 0) & (content(x) == content(F.get(marked, i - 1)))),
    )
    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.col(bits)) - 1
    return F.sort_array(F.transform(again, lambda x: x.bitwiseAND(low)))


def covered(positions: str) -> Column:
    """Words covered by three-word windows at the given positions."""
    new = F.transform(
        positions, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(positions, i + 1) - p, F.lit(3)))
    )
    return F.aggregate(new, F.lit(0).cast("long"), lambda total, x: total + x)


def judge(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    most_trusted: int = MOST_TRUSTED,
    margin: float = MARGIN,
) -> DataFrame:
    """Every row with its counts, score and verdict.

    Trusted documents are those labelled quality 1 and toxic 0; of more than `most_trusted`, as
    many are taken by the hash of their id, and likewise of those labelled toxic 1. Corpus counts
    cover every row. A larger `margin` keeps more. Without trusted documents only the plain rules
    reject.

    Returns `row` (all input columns as a struct), `n_words`, `word_chars`, `n_symbols`,
    `n_dup_lines`, `n_repeat_words`, `score`, `toxicity`, `base_failed` (fewer than 50 words, or over half
    of them in repeated windows) and `kept`. A null text has no words and is rejected.
    Repeated rows are judged alike; an empty table gives an empty result.
    """

    def sampled(which: Column) -> DataFrame:
        ids = labels.where(which).select(id_column).distinct()
        return ids.orderBy(F.xxhash64(id_column), id_column).limit(most_trusted)

    trusted = sampled((F.col("quality") == 1) & (F.col("toxic") == 0)).withColumn("trusted", F.lit(True))
    held_out = F.pmod(F.xxhash64(id_column, F.lit("held out")), F.lit(HELD_OUT)) == 0
    weights = bucket_weights(documents, trusted.where(~held_out), text_column, id_column)

    labelled = trusted.select(id_column, F.lit(0).alias("toxic")).union(
        sampled(F.col("toxic") == 1).withColumn("toxic", F.lit(1))
    )
    texts = documents.select(id_column, text_column)
    insults = toxic_words(texts.join(F.broadcast(labelled.where(~held_out)), id_column), text_column)
    sample = texts.join(F.broadcast(labelled.where(held_out)), id_column)
    scored = (
        with_hashes(sample, text_column)
        .where(F.size("words") >= 50)
        .withColumn("insults", toxic_hashes("hashes", insults))
        .select("row.toxic", score("hashes", weights).alias("score"), toxicity("insults", insults).alias("toxicity"))
    )
    trusted_score = F.when(F.col("toxic") == 0, F.col("score"))
    low, median, toxicities = scored.agg(
        F.percentile(trusted_score, F.lit(0.01)),
        F.percentile(trusted_score, F.lit(0.5)),
        F.collect_list(F.struct("toxic", "toxicity")),
    ).first()
    threshold = F.lit(-math.inf if low is None else median - margin * (median - low))

    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    rows = with_hashes(documents, text_column)
    measured = {
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.coalesce(
            F.length("text") - F.length(F.regexp_replace("text", f"[{SYMBOLS}]", "")), F.lit(0)
        ).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_repeat_words": covered("again"),
        "score": score("hashes", weights),
        "toxicity": toxicity("insults", insults),
    }
    # One generated row per document: a filter on the result stays above it. Pushed below, it would
    # compute the word hashes anew for every word. As in `bucket_weights`, the generator is an outer one of a
    # plain column.
    judged = (
        rows.withColumn("lines", F.coalesce(lines, F.array().cast("array<string>")))
        .withColumn("insults", toxic_hashes("hashes", insults))
        .withColumn("windows", window_hashes("hashes"))
        .withColumn("bits", F.length(F.bin(F.size("hashes").cast("long"))))
        .withColumn("marked", marked_windows("windows", "bits"))
        .withColumn("again", repeated_positions("marked", "bits"))
        .select("row", F.array(F.struct(*[value.alias(name) for name, value in measured.items()])).alias("measured"))
        .select("row", F.inline_outer("measured"))
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept",
        ~F.col("base_failed")
        & (F.col("score") >= threshold)
        & (F.col("toxicity") <= most_toxicity(toxicities)),
    )
