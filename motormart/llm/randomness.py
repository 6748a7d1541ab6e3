"""Statistical randomness tests for tokens as Spark expressions, with false discovery rate (FDR) control.

A generated key draws each symbol independently and uniformly from its encoding's alphabet. Identifiers, paths and
slugs do not: they have skewed symbol frequencies, long runs in one half of the alphabet, or serial correlation.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motormart.llm.expressions import let, total

# The alphabet of each encoding, smallest first, with symbols in code point order.
ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "lower_base32": "234567" + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": "+/" + string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64url": "-"
    + string.digits
    + string.ascii_uppercase
    + "_"
    + string.ascii_lowercase,
}
# Tokens with a p-value below 2 ** -_HALVINGS are never classified as random, which misses about 1 in 200 real keys.
_HALVINGS = 10


def infer_encoding(token: Column) -> Column:
    """Return the encoding with the smallest alphabet that contains all the token's symbols, or null if none does."""
    candidates = (
        F.when(token.rlike(rf"\A[{re.escape(symbols)}]++\z"), name)
        for name, symbols in ALPHABETS.items()
    )
    return F.coalesce(*candidates)


def _uniformity_score(token: Column, alphabet: Column) -> Column:
    """Return Pearson's chi-squared statistic for the symbol frequencies as a z-score.

    A short token leaves most cells empty, so the degrees of freedom are derived from the statistic's exact variance
    and skewness at this length before applying the Wilson-Hilferty cube-root transformation.
    """
    n = F.octet_length(token).cast("double")
    k = F.octet_length(alphabet).cast("double")
    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: (n - F.octet_length(F.replace(token, symbol))) ** 2,
    )
    standardized = (k / n * total(squared_counts) - n - (k - 1)) / F.sqrt(
        2 * (k - 1) * (n - 1) / n
    )

    def to_z_score(dof: Column) -> Column:
        return (
            F.cbrt(1 + standardized * F.sqrt(2 / dof)) - 1 + 2 / (9 * dof)
        ) / F.sqrt(2 / (9 * dof))

    return let(4 * n * (n - 1) * (k - 1) / (k + 2 * n - 6) ** 2, to_z_score)


def _autocorrelation_score(values: Column) -> Column:
    """Return the lag-1 autocorrelation z-score for values with mean 0 and variance 1."""
    products = F.transform(
        values, lambda value, i: value * F.coalesce(F.get(values, i + 1), F.lit(0))
    )
    return total(products) / F.sqrt(F.size(values) - 1)


def compute_randomness_scores(token: Column, encoding: Column) -> Column:
    """Return four scores that are standard normal for a random token.

    ``uniformity`` tests the symbol frequencies and ``balance`` the split between the two halves of the alphabet;
    ``runs`` tests the number of runs within a half; ``serial`` is the lag-1 autocorrelation of the symbol indices.
    The result is null if the encoding is null or the token has fewer than two symbols.
    """

    def run_tests(alphabet: Column) -> Column:
        k = F.octet_length(alphabet)

        def standardize(symbol: Column) -> Column:
            return (F.instr(alphabet, symbol) - (k + 1) / 2) / F.sqrt((k * k - 1) / 12)

        def compute_scores(values: Column) -> Column:
            signs = F.transform(values, lambda value: F.signum(value))
            return F.struct(
                _uniformity_score(token, alphabet).alias("uniformity"),
                (total(signs) / F.sqrt(F.size(values))).alias("balance"),
                (-let(signs, _autocorrelation_score)).alias("runs"),
                _autocorrelation_score(values).alias("serial"),
            )

        return let(F.transform(F.split(token, ""), standardize), compute_scores)

    alphabets = F.map_from_arrays(
        F.lit(list(ALPHABETS)), F.lit(list(ALPHABETS.values()))
    )
    return F.when(
        encoding.isNotNull() & (F.octet_length(token) > 1),
        let(alphabets[encoding], run_tests),
    )


def p_value(scores: Column) -> Column:
    """Return the combined p-value of the four tests: the chi-squared upper tail with 4 degrees of freedom."""

    def compute_statistic(z_scores: Column) -> Column:
        # The runs and serial scores have correlation -3/4, so only the residual of the serial score is counted.
        serial_term = (z_scores["serial"] + 0.75 * z_scores["runs"]) ** 2 / (
            1 - 0.75**2
        )
        return (
            z_scores["uniformity"] ** 2
            + z_scores["balance"] ** 2
            + z_scores["runs"] ** 2
            + serial_term
        )

    return let(
        let(scores, compute_statistic) / 2,
        lambda half_chi2: F.exp(-half_chi2) * (1 + half_chi2),
    )


def assign_stratum(token: Column, encoding: Column) -> Column:
    """Return a stratum key for tokens with similar test power: the encoding and a length bucket, two per doubling."""
    return F.concat(
        encoding, F.lit(":"), F.floor(2 * F.log2(F.octet_length(token))).cast("string")
    )


def compute_fdr_cutoffs(scored_tokens: DataFrame, max_fdr: float) -> dict[str, float]:
    """For each ``stratum`` of distinct tokens, return the ``p`` above which a token is classified as random.

    Random tokens have uniform p-values while others concentrate near 0, so twice the count above 0.5, plus three
    standard errors, bounds the number of random tokens (Storey, 2002). The cutoff is the lowest power of two at which
    the FDR estimated from that bound is at most ``max_fdr``. The tests have less power on short tokens, which therefore
    get stricter cutoffs. There are fewer than a thousand strata, so the result is safe to collect.
    """
    histogram = (
        scored_tokens.where(F.col("p") > 0.5**_HALVINGS)
        .groupBy("stratum", (F.floor(-F.log2("p")) + 1).alias("halvings"))
        .agg(F.count("*").alias("n"))
    )
    cumulative_window = Window.partitionBy("stratum").orderBy("halvings")
    n_above_half = F.sum(F.when(F.col("halvings") == 1, F.col("n")).otherwise(0)).over(
        cumulative_window
    )
    cutoff = F.pow(0.5, F.col("halvings"))
    max_random_count = 2 * (n_above_half + 3 * F.sqrt(n_above_half + 1)) * (1 - cutoff)
    valid_cutoff = F.when(
        max_random_count >= (1 - max_fdr) * F.sum("n").over(cumulative_window), cutoff
    )
    return dict(
        histogram.withColumn("cutoff", valid_cutoff)
        .groupBy("stratum")
        .agg(F.min("cutoff"))
        .dropna()
        .collect()
    )
