"""Secret detection and redaction using only native Spark expressions, without shuffling text.

Three regex rules match well-known formats. Randomness tests detect keys that have no recognisable prefix or name.
Positions are zero-based code point offsets, with exclusive ends.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motormart.llm import randomness
from motormart.llm.expressions import let, null_to_empty, prefix_scan

MAX_FDR = 0.05
PLACEHOLDER = "[SECRET]"


@dataclass(frozen=True)
class Rule:
    """A regex rule that flags capture ``group`` as a secret if it has at least ``min_length`` characters.

    Matches are leftmost and non-overlapping, and the group must end where the match ends.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


PATTERN_RULES = (
    Rule(
        "assign",
        r"""(?i)(?=[psta])(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        8,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
)
RANDOM_RULE = Rule("random", r"(?<![\w+/-])[\w+/-]{20,}+={0,2}")
KINDS = tuple(rule.kind for rule in (*PATTERN_RULES, RANDOM_RULE))

# Numbers, and words or identifiers without digits, are treated as plain text rather than encoded keys.
_PLAIN_TEXT_PATTERN = (
    r"\A(?:[\d+/_-]++|[A-Z+/_-]++|(?:[A-Z]?[a-z]{2,}+|[a-z+/_-])++)=*\z"
)
_SPAN_SCHEMA = "struct<start: int, rule: int, end: int, value: string>"
_UTF32_BOM = b"\x00\x00\xfe\xff"


def _find_match_spans(text: Column, rule: Rule, whole_matches: bool = False) -> Column:
    """Return the spans of ``text`` that match ``rule``.

    Spark does not return match offsets, so they are derived from the cumulative lengths of the matches and gaps.
    """

    def extract_group(group: int) -> Column:
        return F.regexp_extract_all(text, F.lit(rule.pattern), group)

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(
            end - F.length(value), F.lit(KINDS.index(rule.kind)), end, value
        ).cast(_SPAN_SCHEMA)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(
            extract_group(rule.group) if rule.group else matches,
            prefix_scan(strides, lambda a, b: a + b),
            build_span,
        )
        if whole_matches and rule.group:
            spans = F.zip_with(
                spans,
                matches,
                lambda span, match: span.withField(
                    "start", span["end"] - F.length(match)
                ),
            )
        valid_spans = F.filter(
            spans, lambda span: F.length(span["value"]) >= rule.min_length
        )
        return F.when(F.size(matches) > 0, valid_spans).otherwise(F.array())

    return let(extract_group(0), locate_matches)


def _score_token(token: Column) -> Column:
    """Return a token's ``stratum`` and p-value ``p``. Both are null if it matches no known encoding."""

    def score_unpadded(unpadded: Column) -> Column:
        def score_for_encoding(encoding: Column) -> Column:
            p = randomness.p_value(
                randomness.compute_randomness_scores(unpadded, encoding)
            )
            return F.struct(
                randomness.assign_stratum(unpadded, encoding).alias("stratum"),
                p.alias("p"),
            )

        return let(
            F.when(
                ~unpadded.rlike(_PLAIN_TEXT_PATTERN),
                randomness.infer_encoding(unpadded),
            ),
            score_for_encoding,
        )

    return let(F.rtrim(token, F.lit("=")), score_unpadded)


def _find_secret_spans(
    docs: DataFrame, max_fdr: float, whole_matches: bool = False
) -> Column:
    """Return each text's sorted secret spans. A first pass over the corpus's distinct tokens sets the FDR cutoffs."""
    text = null_to_empty("text")
    tokens = docs.select(
        F.explode(F.regexp_extract_all(text, F.lit(RANDOM_RULE.pattern), 0)).alias(
            "token"
        )
    )
    token_scores = tokens.select(
        F.xxhash64("token").alias("hash"),
        F.inline(F.array(_score_token(F.col("token")))),
    )
    cutoffs = randomness.compute_fdr_cutoffs(token_scores.dropna().distinct(), max_fdr)
    cutoff_map = F.map_from_arrays(
        F.lit(list(cutoffs)), F.lit(list(cutoffs.values()))
    ).cast("map<string, double>")

    def is_random(span: Column) -> Column:
        return let(
            _score_token(span["value"]),
            lambda score: score["p"] > F.try_element_at(cutoff_map, score["stratum"]),
        )

    def drop_covered_random_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            def should_keep(span: Column, idx: Column) -> Column:
                return (span["rule"] < len(PATTERN_RULES)) | (
                    span["end"] > F.coalesce(F.get(max_ends, idx - 1), F.lit(0))
                )

            return F.filter(spans, should_keep)

        return let(prefix_scan(spans["end"], F.greatest), filter_spans)

    pattern_spans = [
        _find_match_spans(text, rule, whole_matches) for rule in PATTERN_RULES
    ]
    return let(
        F.sort_array(
            F.concat(
                *pattern_spans,
                F.filter(_find_match_spans(text, RANDOM_RULE), is_random),
            )
        ),
        drop_covered_random_spans,
    )


def find_secrets(
    docs: DataFrame, max_fdr: float = MAX_FDR, whole_matches: bool = False
) -> DataFrame:
    """Add or replace ``secrets``: the ``kind``, ``start`` and ``end`` of each secret in the full ``text``.

    Spans are sorted by start, then in ``KINDS`` order. Spans from different patterns may overlap, but a ``random`` span
    is included only if no pattern span covers it. Null or empty text has no secrets. All rows are preserved, including
    duplicates. An ``assign`` span covers the value that ``redact`` replaces; with ``whole_matches`` it starts at the
    preceding key name.
    """

    def format_span(span: Column) -> Column:
        kind = F.lit(list(KINDS))[span["rule"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return docs.withColumn(
        "secrets",
        F.transform(_find_secret_spans(docs, max_fdr, whole_matches), format_span),
    )


def redact(
    docs: DataFrame, max_fdr: float = MAX_FDR, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, merging overlapping spans.

    Nulls and texts without secrets are unchanged.
    """

    def redact_spans(spans: Column) -> Column:
        starts = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
        ends = F.array_append(spans["start"], F.length("text"))

        # UTF-32 is fixed-width, so each segment can be sliced without rescanning the text from the start.
        def extract_segments(utf32_bytes: Column) -> Column:
            def extract_segment(start: Column, end: Column) -> Column:
                segment_bytes = F.substring(
                    utf32_bytes, 4 * start + 1, 4 * (end - start)
                )
                return F.when(
                    start <= end,
                    F.decode(F.concat(F.lit(_UTF32_BOM), segment_bytes), "UTF-32"),
                )

            return F.zip_with(starts, ends, extract_segment)

        redacted = F.array_join(
            let(F.encode("text", "UTF-32"), extract_segments), placeholder
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(F.col("text"))

    return docs.withColumn("text", let(_find_secret_spans(docs, max_fdr), redact_spans))
