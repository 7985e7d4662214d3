"""Bigram counts: validation, the clean n-gram table, trends and forecasts.

A loaded n-gram table has one row per (phrase, year), so a phrase holds at
most one row per year: per-phrase windows and the smoothing's per-phrase
list of observed years are as long as the phrase's own rows, and no single
phrase can hold a large share of the table.  Nothing here builds a
zero-filled series, so an odd year far from the others adds no work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasescope.functions.dates import decade
from phrasescope.functions.text import fold_phrase, ngram_prefix

NGRAM_COLUMNS = ["phrase", "year", "match_count", "volume_count"]


# --- validation and loading -------------------------------------------------

def _line_is_valid() -> F.Column:
    return (F.col("match_count").isNotNull() & F.col("volume_count").isNotNull()
            & (F.col("volume_count") <= F.col("match_count")))


def typed_lines(lines: DataFrame) -> DataFrame:
    """Add phrase, year, match_count and volume_count to raw text lines.

    All four are NULL unless the line has exactly four tab-separated fields. A year or count that is no whole number
    is NULL, and then both counts are, so that the line is invalid."""
    parts = F.split("line", "\t", -1)

    def number(at: int, kind: str) -> F.Column:
        text = F.get(parts, at)
        return F.when((F.size(parts) == 4) & text.rlike("^-?[0-9]+$"), text.try_cast(kind))

    split = lines.select("*", F.when(F.size(parts) == 4, F.get(parts, 0)).alias("phrase"), number(1, "int").alias("year"),
                         number(2, "bigint").alias("match_count"), number(3, "bigint").alias("volume_count"))
    whole = F.col("year").isNotNull()
    return split.withColumns({c: F.when(whole, F.col(c)) for c in ("match_count", "volume_count")})


def line_outcomes(lines: DataFrame) -> DataFrame:
    """Lines per validation outcome: ``null_count``, ``volumes_exceed_matches``,
    ``repeat`` (all but one of identical valid lines) and ``ok``.

    Identical lines are counted in one aggregation instead of being numbered,
    so a line repeated millions of times costs one partial count."""
    copies = lines.groupBy(*NGRAM_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    null_count = F.col("match_count").isNull() | F.col("volume_count").isNull()
    exceeds = F.col("volume_count") > F.col("match_count")
    outcomes = F.when(null_count, F.array(F.struct(F.lit("null_count").alias("o"), F.col("c").alias("n")))) \
        .when(exceeds, F.array(F.struct(F.lit("volumes_exceed_matches").alias("o"), F.col("c").alias("n")))) \
        .otherwise(F.array(F.struct(F.lit("ok").alias("o"), F.lit(1).cast("bigint").alias("n")),
                           F.struct(F.lit("repeat").alias("o"), (F.col("c") - 1).alias("n"))))
    return (copies.select(F.explode(outcomes).alias("x"))
            .groupBy(F.col("x.o").alias("outcome")).agg(F.sum("x.n").alias("lines"))
            .where(F.col("lines") > 0))


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Lines with a NULL count or more volumes than matches (the quarantine)."""
    return lines.where(~F.coalesce(_line_is_valid(), F.lit(False)))


def load_ngrams(lines: DataFrame) -> DataFrame:
    """One row per (phrase, year) from the valid lines, with its split prefix.

    Identical lines count once; differing valid lines of one key keep the
    largest match_count, then the largest volume_count."""
    # Both counts in one number, which Spark can aggregate by hash; a struct would need a sort.
    rank = F.col("match_count").cast("decimal(19,0)") * F.lit("1" + "0" * 19).cast("decimal(20,0)") + F.col("volume_count")
    return (lines.where(_line_is_valid()).groupBy("phrase", "year")
            .agg(F.max("match_count").alias("match_count"),
                 F.max_by("volume_count", rank.cast("decimal(38,0)")).alias("volume_count"))
            .withColumn("prefix", ngram_prefix(F.col("phrase"))))


# --- lookups by searched phrase ---------------------------------------------

def searched_phrases(pages: DataFrame) -> DataFrame:
    """Distinct phrases of the catalog searches, with their split prefix."""
    return pages.select("phrase").distinct().withColumn("prefix", ngram_prefix(F.col("phrase")))


def phrase_trend(ngrams: DataFrame, phrases: DataFrame) -> DataFrame:
    """Yearly series of the searched phrases (exact text).

    Joining on (prefix, phrase) lets a prefix-split table skip every split
    that holds no searched phrase (dynamic partition pruning)."""
    return (ngrams.join(phrases.select("prefix", "phrase"), ["prefix", "phrase"])
            .select("phrase", "year", "match_count", "volume_count"))


def read_splits_for(spark, path: str, phrases: DataFrame) -> DataFrame:
    """The prefix-split n-gram table at ``path``, restricted to the splits
    that can hold the given phrases.

    A prefix is two lower-case letters or ``other``, so there are at most
    677 distinct prefixes: collecting them is bounded whatever the number of
    phrases, and the ``prefix IN (...)`` filter prunes every other folder at
    planning time."""
    prefixes = sorted({r["prefix"] for r in phrases.select("prefix").distinct().collect()})
    return spark.read.parquet(path).where(F.col("prefix").isin(prefixes))


def phrase_popularity(ngrams: DataFrame, blended: DataFrame, phrases: DataFrame) -> DataFrame:
    """Per searched phrase: bigram matches and volumes over all years, rated
    books over all runs and their mean blended rating."""
    totals = (phrase_trend(ngrams, phrases).groupBy("phrase")
              .agg(F.sum("match_count").alias("matches"), F.sum("volume_count").alias("volumes")))
    books = blended.groupBy("phrase").agg(F.count(F.lit(1)).alias("n_books"), F.avg("rating").alias("rating"))
    return (phrases.select("phrase").join(totals, "phrase", "left").join(books, "phrase", "left")
            .select("phrase", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
                    F.coalesce("volumes", F.lit(0)).cast("bigint").alias("volumes"),
                    F.coalesce("n_books", F.lit(0)).cast("bigint").alias("n_books"), "rating"))


# --- straight-line forecast ---------------------------------------------------

def line_fits(ngrams: DataFrame, window: int = 10) -> DataFrame:
    """Least-squares line per phrase over its last ``window`` years.

    Years max(first, last - window + 1) .. last count, missing years as 0.
    With t = year - last, the sums of t and t^2 over the n years are closed
    forms, and the sums of x and t*x only need the rows present; so one
    window (for first and last year) and one aggregation, sharing a single
    shuffle by phrase, fit every phrase.  Returns phrase, last_year, n,
    intercept (value at last_year) and slope; phrases with n < 2 are absent."""
    by_phrase = Window.partitionBy("phrase")
    spans = (ngrams.select("phrase", "year", "match_count")
             .withColumn("first_year", F.min("year").over(by_phrase))
             .withColumn("last_year", F.max("year").over(by_phrase))
             .withColumn("start", F.greatest(F.col("first_year"), F.col("last_year") - window + 1))
             .where(F.col("year") >= F.col("start")))
    t = (F.col("year") - F.col("last_year")).cast("double")
    sums = (spans.groupBy("phrase", "last_year", "start")
            .agg(F.sum(F.col("match_count").cast("double")).alias("sx"),
                 F.sum(t * F.col("match_count")).alias("stx")))
    n = (F.col("last_year") - F.col("start") + 1).cast("double")
    st = -(n - 1) * n / 2
    stt = (n - 1) * n * (2 * n - 1) / 6
    slope = (n * F.col("stx") - st * F.col("sx")) / (n * stt - st * st)
    return (sums.withColumn("n", n).where(F.col("n") >= 2)
            .withColumn("slope", slope)
            .withColumn("intercept", (F.col("sx") - F.col("slope") * st) / n)
            .select("phrase", "last_year", "n", "intercept", "slope"))


def forecast_frequency(ngrams: DataFrame, window: int = 10, horizon: int = 5) -> DataFrame:
    """Forecast max(0, a + b * year) for the ``horizon`` years after each
    phrase's last year."""
    fits = line_fits(ngrams, window)
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("j")
    return (fits.select("*", steps)
            .select("phrase", (F.col("last_year") + F.col("j")).cast("int").alias("year"),
                    F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("j")).alias("forecast")))


def forecast_backtest(ngrams: DataFrame, last_training_year: int = 2003, test_years: int = 5,
                      window: int = 10) -> DataFrame:
    """Fit on years up to ``last_training_year`` and score the next years.

    mae = mean absolute error over the test years (absent counts are 0)."""
    fits = line_fits(ngrams.where(F.col("year") <= last_training_year), window)
    first_test = last_training_year + 1
    years = F.explode(F.sequence(F.lit(first_test), F.lit(last_training_year + test_years))).alias("year")
    predicted = fits.select("phrase", "last_year", "intercept", "slope", years).withColumn(
        "forecast", F.greatest(F.lit(0.0), F.col("intercept")
                               + F.col("slope") * (F.col("year") - F.col("last_year"))))
    actual = ngrams.where((F.col("year") >= first_test) & (F.col("year") <= last_training_year + test_years)) \
        .select("phrase", "year", "match_count")
    joined = predicted.join(actual, ["phrase", "year"], "left") \
        .withColumn("actual", F.coalesce(F.col("match_count"), F.lit(0)))
    return (joined.groupBy("phrase")
            .agg(F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"),
                 F.sum("actual").cast("bigint").alias("actual_total"),
                 F.sum("forecast").alias("forecast_total")))


# --- double exponential smoothing --------------------------------------------

def _matmul(x, y):
    """Product of two 2x2 matrices held as structs (a b / c d)."""
    return F.struct((x["a"] * y["a"] + x["b"] * y["c"]).alias("a"), (x["a"] * y["b"] + x["b"] * y["d"]).alias("b"),
                    (x["c"] * y["a"] + x["d"] * y["c"]).alias("c"), (x["c"] * y["b"] + x["d"] * y["d"]).alias("d"))


def _matrix(a, b, c, d):
    return F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c"), F.lit(d).alias("d"))


def smoothed_forecast(ngrams: DataFrame, alpha: float = 0.5, beta: float = 0.3,
                      horizon: int = 5) -> DataFrame:
    """Holt's double exponential smoothing over each phrase's whole series.

    The series runs from the phrase's first to its last year, absent years
    counting 0.  One step maps the state (level, trend) to A (level, trend)
    plus c x, with A = [[1-alpha, 1-alpha], [-alpha beta, 1-alpha beta]] and
    c = (alpha, alpha beta).  The recursion runs as a JVM-side ``aggregate``
    over the observed years only; a run of g zero years before an observed
    year is A^g, computed once per observed year by binary exponentiation
    over the bits of g (none for consecutive years), so the work per phrase
    depends on its rows, never on the span of its years."""
    one_minus_a = 1.0 - alpha
    step_matrix = _matrix(one_minus_a, one_minus_a, -alpha * beta, 1.0 - alpha * beta)
    identity = _matrix(1.0, 0.0, 0.0, 1.0)

    def power(gap):
        def square_and_multiply(acc, bit):
            use = gap.cast("long").bitwiseAND(F.pow(F.lit(2.0), bit).cast("long")) != 0
            return F.struct(F.when(use, _matmul(acc["r"], acc["base"])).otherwise(acc["r"]).alias("r"),
                            _matmul(acc["base"], acc["base"]).alias("base"))
        bits = F.sequence(F.lit(0), F.floor(F.log2(gap.cast("double"))).cast("int"))
        start = F.struct(identity.alias("r"), step_matrix.alias("base"))
        return F.when(gap <= 0, identity).otherwise(F.aggregate(bits, start, square_and_multiply)["r"])

    def with_gap_power(current, previous):
        return F.struct(current["year"].alias("year"), current["x"].alias("x"),
                        power(current["year"] - previous["year"] - 1).alias("m"))

    def advance(state, entry):
        m = entry["m"]
        level = m["a"] * state["l"] + m["b"] * state["b"]
        trend = m["c"] * state["l"] + m["d"] * state["b"]
        new_level = F.lit(one_minus_a) * (level + trend) + F.lit(alpha) * entry["x"]
        new_trend = F.lit(-alpha * beta) * level + F.lit(1.0 - alpha * beta) * trend + F.lit(alpha * beta) * entry["x"]
        return F.struct(new_level.alias("l"), new_trend.alias("b"))

    series = (ngrams.groupBy("phrase")
              .agg(F.sort_array(F.collect_list(F.struct("year", F.col("match_count").cast("double").alias("x"))))
                   .alias("e")))
    e = F.col("e")
    first = F.get(e, 0)
    second_x = F.coalesce(F.get(F.filter(e, lambda entry: entry["year"] == first["year"] + 1), 0)["x"], F.lit(0.0))
    init = F.struct(first["x"].alias("l"), (second_x - first["x"]).alias("b"))
    later = F.zip_with(F.slice(e, 2, F.size(e) - 1), F.slice(e, 1, F.size(e) - 1), with_gap_power)
    fitted = (series.where(F.size(e) >= 2)
              .select("phrase", F.element_at(e, -1)["year"].alias("last_year"),
                      F.aggregate(later, init, advance).alias("s")))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("j")
    return (fitted.select("phrase", "last_year", "s", steps)
            .select("phrase", (F.col("last_year") + F.col("j")).cast("int").alias("year"),
                    F.greatest(F.lit(0.0), F.col("s.l") + F.col("j") * F.col("s.b")).alias("forecast")))


# --- series reports ----------------------------------------------------------

def folded_trend(ngrams: DataFrame) -> DataFrame:
    """Series merged over case and part-of-speech-tag variants of a phrase."""
    return (ngrams.withColumn("folded", fold_phrase(F.col("phrase")))
            .groupBy("folded", "year")
            .agg(F.sum("match_count").alias("match_count"), F.sum("volume_count").alias("volume_count"),
                 F.count(F.lit(1)).alias("variants")))


def relative_frequency(ngrams: DataFrame) -> DataFrame:
    """Each (phrase, year) count as a share of all matches of that year.

    The per-year totals hold one row per distinct year; AQE broadcasts them
    when their measured size is under the broadcast threshold (for
    publication years it always is) and joins by shuffle otherwise."""
    totals = ngrams.groupBy("year").agg(F.sum("match_count").alias("year_total"))
    return (ngrams.join(totals, "year")
            .select("phrase", "year", "match_count", (F.col("match_count") / F.col("year_total")).alias("share")))


def peak_years(ngrams: DataFrame) -> DataFrame:
    """First and last year, years, total and the earliest year of the highest count."""
    peak = F.max(F.struct(F.col("match_count"), (-F.col("year")).alias("neg_year"))).alias("peak")
    return (ngrams.groupBy("phrase")
            .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                 F.count(F.lit(1)).alias("years"), F.sum("match_count").alias("total"), peak)
            .select("phrase", "first_year", "last_year", "years", "total",
                    (-F.col("peak.neg_year")).cast("int").alias("peak_year"),
                    F.col("peak.match_count").alias("peak_count")))


def year_over_year(ngrams: DataFrame) -> DataFrame:
    """Change from the previous calendar year where both years have rows."""
    w = Window.partitionBy("phrase").orderBy("year")
    prev = ngrams.select("phrase", "year", "match_count",
                         F.lag("year").over(w).alias("prev_year"),
                         F.lag("match_count").over(w).alias("previous"))
    return (prev.where(F.col("prev_year") == F.col("year") - 1)
            .select("phrase", "year", "match_count", "previous",
                    (F.col("match_count") - F.col("previous")).alias("change"),
                    (F.col("match_count") / F.col("previous")).alias("ratio")))


def moving_average(ngrams: DataFrame, years: int = 5) -> DataFrame:
    """Trailing ``years``-year mean of match_count, absent years counting 0."""
    w = Window.partitionBy("phrase").orderBy("year").rangeBetween(-(years - 1), 0)
    return ngrams.select("phrase", "year", "match_count",
                         (F.sum("match_count").over(w) / F.lit(float(years))).alias("avg5"))


def top_phrases_by_decade(ngrams: DataFrame, k: int = 10) -> DataFrame:
    """The k phrases with the most matches per decade (ties by phrase text).

    The ``rank <= k`` filter becomes a window group limit, so each map task
    forwards only its k best phrases per decade."""
    sums = (ngrams.withColumn("decade", decade(F.col("year")))
            .groupBy("decade", "phrase").agg(F.sum("match_count").alias("matches")))
    w = Window.partitionBy("decade").orderBy(F.col("matches").desc(), F.col("phrase").asc())
    return (sums.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("decade", "rank", "phrase", "matches"))


def prefix_sizes(ngrams: DataFrame) -> DataFrame:
    """Rows, distinct phrases and matches per split prefix."""
    return (ngrams.groupBy("prefix")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("phrase").alias("phrases"),
                 F.sum("match_count").alias("matches")))


def approx_distinct_phrases_by_prefix(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct phrase texts per prefix."""
    return (lines.withColumn("prefix", ngram_prefix(F.col("phrase"))).groupBy("prefix")
            .agg(F.approx_count_distinct("phrase", rsd).alias("phrases")))


def top_phrases(ngrams: DataFrame, k: int = 100) -> DataFrame:
    """The k heaviest phrases by total matches.

    Totals are exact: the per-phrase sum is a partial aggregation whose
    shuffle carries one row per phrase and map task, and the top k is a
    bounded take-ordered, so exactness costs no more than a sketch here."""
    totals = ngrams.groupBy("phrase").agg(F.sum("match_count").alias("matches_est"))
    return totals.orderBy(F.col("matches_est").desc(), F.col("phrase").asc()).limit(k)


def decade_comparison(dated: DataFrame, ngrams: DataFrame, phrases: DataFrame) -> DataFrame:
    """Per searched phrase and decade: dated catalog books beside bigram matches."""
    books = dated.groupBy("phrase", "decade").agg(F.count(F.lit(1)).alias("books"))
    matches = (phrase_trend(ngrams, phrases).withColumn("decade", decade(F.col("year")))
               .groupBy("phrase", "decade").agg(F.sum("match_count").alias("matches")))
    return (books.join(matches, ["phrase", "decade"], "full")
            .select("phrase", "decade", F.coalesce("books", F.lit(0)).cast("bigint").alias("books"),
                    F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"))
            .where((F.col("books") > 0) | (F.col("matches") > 0)))


def merge_prefix_reload(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Replace whole prefix splits of ``table`` with a cleaned reload batch.

    Splits named by the batch are dropped and the batch's rows take their
    place; other splits pass unchanged.  The result is a function of the
    table's other splits and the batch alone, so applying it twice is the
    same as once."""
    reloaded = batch.select("prefix").distinct()
    kept = table.join(reloaded, "prefix", "left_anti").select(*table.columns)
    return kept.unionByName(batch.select(*table.columns))
