"""Approximate and sampled views of the ratings, each with a stated error.

HyperLogLog++ distinct counts and Greenwald-Khanna quantiles are Spark built-ins
whose sketches merge map-side, so the shuffle carries one small sketch per
group and task rather than the ratings themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.rating_lines import RATING_COLUMNS

# Persists an intermediate table under a name and returns it re-read.
Keep = Callable[[DataFrame, str], DataFrame]

# Relative standard deviation of the distinct-count sketches: 5 % is five
# standard deviations away.
DISTINCT_RSD = 0.01

# Rank accuracy of the quantile sketch: rank error at most N / accuracy.
QUANTILE_ACCURACY = 100_000

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_raters_per_movie(ratings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers of each movie.

    A sketch takes about 13 KB, so ratings are brought together by movie first: a task then
    holds the sketches of its own movies, not of all.
    """
    pairs = ratings.select("MovieID", "CustomerID").repartition("MovieID")
    return pairs.groupBy("MovieID").agg(
        F.approx_count_distinct("CustomerID", rsd).alias("ApproxRaters")
    )


def approx_monthly_distinct_raters(ratings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (
        ratings.withColumn("Month", F.trunc("Date", "month"))
        .groupBy("Month")
        .agg(F.approx_count_distinct("CustomerID", rsd).alias("ApproxCustomers"))
    )


def customer_rating_counts(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("n"))


def approx_customer_count_quantiles(
    ratings: DataFrame,
    probabilities: tuple[float, ...] = QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate quantiles of the number of ratings per customer."""
    sketch = customer_rating_counts(ratings).agg(
        F.percentile_approx("n", list(probabilities), accuracy).alias("_values")
    )
    pairs = F.arrays_zip(
        F.array(*[F.lit(p) for p in probabilities]).alias("P"), F.col("_values").alias("RatingsAtP")
    )
    return sketch.select(F.inline(pairs)).select(
        F.col("P").cast("double"), F.col("RatingsAtP").cast("long")
    )


def approx_heavy_raters(
    ratings: DataFrame, share: float = 0.001, keep: Keep | None = None
) -> DataFrame:
    """Customers holding at least ``share`` of all ratings.

    Per-customer counts are combined map-side, so the shuffle carries at most
    one row per customer and task; the counts are exact, which is within any
    error bound. ``keep`` writes the counts once, so the total (a scalar
    subquery) and the filter read them instead of parsing the ratings twice.
    """
    counts = customer_rating_counts(ratings)
    if keep is not None:
        counts = keep(counts, "customer_counts")
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(share) * total).select(
        "CustomerID", F.col("n").alias("ApproxCount")
    )


def _uniform(seed: int, *cols: str) -> F.Column:
    """A pseudo-random number in [0, 1) fixed by the seed and the row's lineage."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11)
    return bits.cast("double") / F.lit(float(1 << 53))


def sample_ratings_by_value(
    classified: DataFrame,
    fractions: dict[int, float] | None = None,
    seed: int = 7,
) -> DataFrame:
    """Stratified sample of ratings: each row kept with the probability of its value.

    The draw hashes the seed with the line's file and position, so the sample
    is the same for a seed however the input is partitioned, and repeated
    record lines are drawn independently.
    """
    fractions = fractions or {1: 0.05, 2: 0.05, 3: 0.01, 4: 0.01, 5: 0.01}
    probability = F.lit(0.0)
    for value, fraction in sorted(fractions.items(), reverse=True):
        probability = F.when(F.col("Rating") == value, F.lit(fraction)).otherwise(probability)
    rated = classified.where(F.col("LineKind") == "rating")
    return rated.where(_uniform(seed, "source_file", "line_no") < probability).select(
        *RATING_COLUMNS
    )


def minhash_signatures(sets: DataFrame, hashes: int, seed: int) -> DataFrame:
    """``(MovieID, Signature)``: for each of ``hashes`` seeded hash functions, the
    minimum hash over the movie's customers.

    All minima are taken in one pass over the pairs, and the shuffle carries one row per
    movie and task, never the customer sets.
    """
    minima = [F.min(F.xxhash64(F.lit(seed), F.lit(i), "CustomerID")) for i in range(hashes)]
    return sets.groupBy("MovieID").agg(F.array(*minima).alias("Signature"))


def approx_similar_movie_pairs(
    ratings: DataFrame,
    *,
    min_customers: int = 20,
    threshold: float = 0.5,
    bands: int = 40,
    rows_per_band: int = 3,
    candidate_floor: float = 0.3,
    seed: int = 17,
    keep: Keep | None = None,
) -> DataFrame:
    """Movie pairs whose customer sets have a Jaccard similarity of at least ``threshold``.

    MinHash with banding finds candidates without comparing all pairs: two
    movies become candidates when all ``rows_per_band`` minimum hashes of some
    band agree, which for a pair at similarity 0.5 happens in at least one of
    40 bands of 3 with probability above 0.99. Candidates whose signature
    agreement is below ``candidate_floor`` are dropped, and the rest are checked
    exactly: each candidate meets the customers of its smaller movie once, and
    a semi join counts those the larger movie shares. ``ApproxJaccard`` is that
    exact similarity. ``keep`` writes the distinct movie-customer pairs once,
    since every later step reads them.
    """
    hashes = bands * rows_per_band
    sets = ratings.select("MovieID", "CustomerID").distinct()
    if keep is not None:
        sets = keep(sets, "movie_customers")
    sizes = sets.groupBy("MovieID").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_customers)
    eligible = sets.join(sizes.select("MovieID"), "MovieID", "left_semi")
    signatures = minhash_signatures(eligible, hashes, seed)
    keys = signatures.select(
        "MovieID",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda b: F.xxhash64(F.slice("Signature", b * rows_per_band + 1, rows_per_band)),
            )
        ).alias("band", "key"),
    )
    left, right = keys.alias("l"), keys.alias("r")
    candidates = (
        left.join(right, ["band", "key"])
        .where(F.col("l.MovieID") < F.col("r.MovieID"))
        .select(F.col("l.MovieID").alias("MovieA"), F.col("r.MovieID").alias("MovieB"))
        .distinct()
    )
    sig_a = signatures.select(F.col("MovieID").alias("MovieA"), F.col("Signature").alias("_sa"))
    sig_b = signatures.select(F.col("MovieID").alias("MovieB"), F.col("Signature").alias("_sb"))
    agreement = F.aggregate(
        F.zip_with("_sa", "_sb", lambda x, y: F.when(x == y, 1).otherwise(0)), F.lit(0), lambda acc, v: acc + v
    ) / F.lit(float(hashes))
    likely = (
        candidates.join(sig_a, "MovieA").join(sig_b, "MovieB").where(agreement >= candidate_floor)
        .select("MovieA", "MovieB")
    )
    size_a = sizes.select(F.col("MovieID").alias("MovieA"), F.col("n").alias("_na"))
    size_b = sizes.select(F.col("MovieID").alias("MovieB"), F.col("n").alias("_nb"))
    oriented = likely.join(size_a, "MovieA").join(size_b, "MovieB").select(
        "MovieA",
        "MovieB",
        "_na",
        "_nb",
        F.when(F.col("_na") <= F.col("_nb"), F.col("MovieA")).otherwise(F.col("MovieB")).alias("_small"),
        F.when(F.col("_na") <= F.col("_nb"), F.col("MovieB")).otherwise(F.col("MovieA")).alias("_large"),
    )
    members = eligible.select(F.col("MovieID").alias("_small"), "CustomerID")
    shared = (
        oriented.join(members, "_small")
        .join(
            eligible.select(F.col("MovieID").alias("_large"), "CustomerID"),
            ["_large", "CustomerID"],
            "left_semi",
        )
        .groupBy("MovieA", "MovieB", "_na", "_nb")
        .agg(F.count(F.lit(1)).alias("_shared"))
    )
    jaccard = F.col("_shared") / (F.col("_na") + F.col("_nb") - F.col("_shared"))
    return shared.select("MovieA", "MovieB", jaccard.alias("ApproxJaccard")).where(
        F.col("ApproxJaccard") >= threshold
    )
