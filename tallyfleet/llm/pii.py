"""Detect and redact personally identifiable information (PII) using only DataFrame functions.

Strict format matches (email, ip, card, phone) seed a bootstrapping process. The words around each identifier-like
string are its context patterns. Confidence propagates both ways over the bipartite graph of patterns and values: a
pattern is trusted when its values are mostly of one known kind, and a trusted pattern labels its remaining values,
which can support further patterns. For example, "call us on +1 202 555 0100" helps detect "call us on (202) 555-0199".
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfleet.llm.documents import row_key, text_or_empty
from tallyfleet.operators.joins import spread_join
from tallyfleet.sources.folders import materialize


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and weights that determine when a context pattern is trusted.

    A pattern's confidence for a kind is support / (support + rival_weight * rivals + unknown_weight * unknown + prior).
    Support is the total confidence of its distinct values of that kind, rivals is the total for other kinds, and
    unknown is the number of unlabelled values. Newly labelled values support patterns in the next iteration, until
    convergence or for at most `steps` iterations, if set. Values shorter than `min_length` characters are ignored
    unless they are seeds.
    """

    steps: int | None = None
    min_length: int = 6
    min_confidence: float = 0.75
    rival_weight: float = 2.0
    unknown_weight: float = 0.2
    prior: float = 1.0


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and passes the Luhn check."""
    weighted_digits = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""),
        lambda digit, idx: F.when(idx % 2 == 0, digit).otherwise(
            F.translate(digit, "0123456789", "0246813579")
        ),
    )
    checksum = F.aggregate(
        weighted_digits, F.lit(0), lambda acc, digit: acc + digit.cast("int")
    )
    return F.when(F.length(_extract_digits(value)).between(13, 19), checksum % 10 == 0)


_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CANDIDATE = "candidate"

# Regex and validator for each kind. Possessive quantifiers and lookbehinds keep matching linear and avoid JVM
# stack overflows on long runs; they do not change what matches.
_FORMATS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: value.isNotNull(),
    ),
    "ip": (
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
    ),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    # Groups of digits, or a word containing a digit, an at sign or an underscore.
    _CANDIDATE: (
        r"(?<![\p{L}0-9@_.%+/-])(?:\(?[0-9]++(?:[ ().-]{1,2}[0-9]++)++|(?=[\p{L}.%+/-]*+[0-9@_])[\p{L}0-9@_])"
        r"[\p{L}0-9@_]*+(?:[.%+/-]++[\p{L}0-9@_]++)*+",
        lambda value: value.isNotNull(),
    ),
}

BASE_KINDS = tuple(kind for kind in _FORMATS if kind != _CANDIDATE)

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}\n]"
_SPAN_COLUMNS = ("start", "end", "start_byte", "end_byte")


def find_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return one row per PII span: row_key, doc_id, kind, confidence, start, end (code points), start_byte, end_byte.

    Strict format spans are the leftmost non-overlapping matches of their kind and have confidence 1. Any other mention
    of a known value gets the kind "<kind>_like", unless it overlaps a strict span. `seeds` optionally adds known values
    as (value, kind). A mention is a whole run of digit groups, or a word containing a digit, at sign or underscore.

    Null or empty texts have no spans, long texts are searched in full, and duplicate rows share one set of spans. Ties
    between kinds go to the alphabetically last one. Empty input returns no rows.
    """
    min_length = settings.min_length
    if seeds is not None:
        (min_length,) = seeds.agg(
            F.least(F.min(F.length("value")), F.lit(min_length))
        ).first()
    mentions = materialize(_extract_mentions(docs, min_length))
    if min_length < settings.min_length:
        is_short = F.length("value") < settings.min_length
        seed_values = seeds.select("value").distinct()
        short_mentions = spread_join(
            mentions.filter(is_short), seed_values, ["value"], by=["row_key"]
        )
        mentions = materialize(mentions.filter(~is_short).unionByName(short_mentions))
    strict = mentions.filter(F.col("kind") != _CANDIDATE)
    candidates = mentions.filter(F.col("kind") == _CANDIDATE)
    all_seeds = strict.select("value", "kind")
    if seeds is not None:
        all_seeds = all_seeds.unionByName(seeds.select("value", "kind").dropna())
    known_values = expand_seeds(
        mentions.select(F.explode("patterns").alias("pattern"), "value"),
        all_seeds,
        settings,
    )
    inferred = spread_join(
        candidates.drop("kind"), known_values, ["value"], by=["row_key"]
    )
    spans = strict.withColumn("confidence", F.lit(1.0)).unionByName(
        inferred.withColumn("kind", F.expr("kind || '_like'"))
    )
    return spans.select(
        "row_key", "row_key.doc_id", "kind", "confidence", *_SPAN_COLUMNS
    )


def expand_seeds(
    edges: DataFrame, seeds: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Propagate seed labels over (pattern, value) edges. Return (value, kind, confidence) for seeds and new values."""
    edges = materialize(edges.distinct())
    known_values = materialize(
        seeds.groupBy("value").agg(
            F.max("kind").alias("kind"), F.lit(1.0).alias("confidence")
        )
    )
    for _ in islice(count(), settings.steps):
        labelled_edges = spread_join(
            edges, known_values, ["value"], by=["pattern"], how="left"
        )
        trusted_patterns = materialize(_find_trusted_patterns(labelled_edges, settings))
        new_values = materialize(
            spread_join(edges, trusted_patterns, ["pattern"], by=["value"])
            .groupBy("value")
            .agg(F.max(F.struct("confidence", "kind")).alias("best"))
            .join(known_values, "value", "left_anti")
            .select("value", "best.kind", "best.confidence")
        )
        if new_values.isEmpty():
            break
        known_values = known_values.unionByName(new_values)
    return known_values


def spans_per_document(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return one row per input row: doc_id and `spans`, a sorted array of (start, end, kind, confidence)."""
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "end", "kind", "confidence"))
    )
    spans_by_row = spans.groupBy("row_key").agg(sorted_spans.alias("spans"))
    joined = docs.select(row_key().alias("row_key")).join(
        spans_by_row.hint("merge"), "row_key", "left"
    )
    return joined.select(
        "row_key.doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def redact(
    docs: DataFrame,
    spans: DataFrame,
    derived: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Replace each span in the text with a tag such as <EMAIL>, keeping all rows and columns of `docs`.

    Overlapping spans are merged and take the first span's tag. Texts without spans, including nulls, are unchanged.
    `derived` maps columns computed from the text to functions that recompute them for redacted rows.
    """
    preceding_spans = (
        Window.partitionBy("row_key")
        .orderBy("start", "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_span = F.col("start_byte") >= F.col("covered")
    edits = (
        spans.withColumn(
            "covered", F.coalesce(F.max("end_byte").over(preceding_spans), F.lit(0))
        )
        .groupBy("row_key")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.when(starts_new_span, F.struct("covered", "start_byte", "kind"))
                )
            ).alias("edits"),
            F.max("end_byte").alias("rest"),
        )
    )

    def apply_edits(utf8: Column) -> Column:
        def render_edit(edit: Column) -> Column:
            prefix = F.substring(
                utf8, edit["covered"] + 1, edit["start_byte"] - edit["covered"]
            )
            return F.concat(
                prefix.cast("string"), F.lit("<"), F.upper(edit["kind"]), F.lit(">")
            )

        suffix = F.substr(utf8, F.col("rest") + 1).cast("string")
        return F.concat(F.array_join(F.transform("edits", render_edit), ""), suffix)

    # Byte offsets allow constant-time seeks, unlike code points. The one-element array makes the cast run once per text.
    redacted_text = F.transform(
        F.array(F.make_valid_utf8("row.text").cast("binary")), apply_edits
    )[0]
    keyed_docs = docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    updated_row = F.col("row").withField("text", F.col("redacted"))
    for name, derive in (derived or {}).items():
        updated_row = updated_row.withField(
            name, derive(F.col("redacted")).cast(docs.schema[name].dataType)
        )
    return (
        keyed_docs.join(edits.hint("merge"), "row_key", "left")
        .select(
            "row", F.when(F.col("edits").isNotNull(), redacted_text).alias("redacted")
        )
        .select(
            F.when(F.col("redacted").isNull(), F.col("row"))
            .otherwise(updated_row)
            .alias("row")
        )
        .select("row.*")
    )


def _extract_mentions(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the offsets, value and patterns of all strict matches and of the candidates that overlap none of them."""
    kind_window = Window.partitionBy("row_key", "kind").orderBy("place")
    running_window = kind_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_offsets = (
        _matches(docs, min_length)
        .distinct()
        .repartition("row_key")
        .withColumns(
            {
                name: F.sum(f"advance.{name}").over(running_window).cast("int")
                for name in ("end", "end_byte")
            }
        )
        .withColumns(
            {
                "start": F.expr("end - length(value)"),
                "start_byte": F.expr("end_byte - octet_length(value)"),
            }
        )
    )

    def aggregate_strict(
        agg_func: Callable[[Column], Column], column: str, order: Column
    ) -> Column:
        window = Window.partitionBy("row_key").orderBy(order)
        return agg_func(F.when(F.col("kind") != _CANDIDATE, F.col(column))).over(window)

    overlaps_strict = (
        aggregate_strict(F.max, "end", F.asc("start")) > F.col("start")
    ) | (aggregate_strict(F.min, "start", F.desc("start")) < F.col("end"))
    return (
        with_offsets.withColumn(
            "hidden", (F.col("kind") == _CANDIDATE) & overlaps_strict.eqNullSafe(True)
        )
        .filter("NOT hidden")
        .select("row_key", "kind", "value", *_SPAN_COLUMNS, "patterns")
    )


def _matches(docs: DataFrame, min_length: int) -> DataFrame:
    """Return valid matches with their patterns and `advance`, the distance from the previous match's end to their own.

    Each text is split into alternating gaps and matches per kind. Invalid matches are dropped before being exploded.
    """
    text, kind, gaps, values, valid_indices = map(
        F.col, ("text", "kind", "gaps", "values", "places")
    )

    def split_on_pattern(name: str, pattern: str) -> Column:
        parts = F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(
            text, F.lit(pattern), 0
        ).alias("values")
        return F.when(text.rlike(pattern), F.struct(F.lit(name).alias("kind"), *parts))

    def is_valid_match(idx: Column) -> Column:
        is_valid = F.coalesce(
            *[
                F.when(kind == name, validate(values[idx]))
                for name, (_, validate) in _FORMATS.items()
            ]
        )
        return is_valid & ((kind != _CANDIDATE) | (F.length(values[idx]) >= min_length))

    def build_match_struct(idx: Column, ordinal: Column) -> Column:
        def compute_advance(length_func: Callable[[Column], Column]) -> Column:
            index_range = F.sequence(
                F.zeroifnull(F.get(valid_indices, ordinal - 1) + 1), idx
            )
            return F.aggregate(
                index_range,
                F.lit(0),
                lambda acc, i: acc + length_func(gaps[i]) + length_func(values[i]),
            )

        return F.struct(
            idx.alias("place"),
            values[idx].alias("value"),
            F.struct(
                compute_advance(F.length).alias("end"),
                compute_advance(F.octet_length).alias("end_byte"),
            ).alias("advance"),
            F.reverse(_first_words(F.reverse(gaps[idx]), 2)).alias("before"),
            _first_words(gaps[idx + 1], 1).alias("after"),
        )

    return (
        docs.filter(text_or_empty().rlike("[0-9@_]"))
        .select(
            row_key().alias("row_key"), F.make_valid_utf8(text_or_empty()).alias("text")
        )
        .select(
            "row_key",
            F.inline(
                F.array(
                    *(
                        split_on_pattern(name, pattern)
                        for name, (pattern, _) in _FORMATS.items()
                    )
                )
            ),
        )
        .withColumn(
            "places", F.filter(F.transform(values, lambda _, idx: idx), is_valid_match)
        )
        .select(
            "row_key", "kind", F.inline(F.transform(valid_indices, build_match_struct))
        )
        .withColumn("patterns", _context_patterns(F.col("before"), F.col("after")))
        .drop("before", "after")
    )


def _first_words(gap: Column, n_words: int) -> Column:
    """Return the prefix of `gap` containing up to `n_words` whole words, stopping early at a digit or newline."""
    return F.regexp_extract(
        gap, rf"\A(?:{_WORD_SEPARATOR_PATTERN}*+\p{{L}}++){{0,{n_words}}}", 0
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Build a value's same-line patterns: the two preceding words, the word on each side, and a label like "tel:"."""

    def extract_word(context: Column, pattern: str, group: int = 1) -> Column:
        return F.nullif(F.regexp_extract(F.lower(context), pattern, group), F.lit(""))

    word = r"(?<!\p{L})(\p{L}++)"
    separator = _WORD_SEPARATOR_PATTERN
    previous_word = extract_word(before, rf"{word}{separator}*+\z")
    return F.array_compact(
        F.array(
            F.concat(
                extract_word(before, rf"{word}{separator}++{word}{separator}*+\z"),
                F.lit(" "),
                previous_word,
                F.lit(" _"),
            ),
            F.concat(
                previous_word,
                F.lit(" _ "),
                extract_word(after, rf"\A{separator}*+{word}"),
            ),
            F.concat(extract_word(before, rf"{word}\.? *[:=#] *\z"), F.lit(": _")),
        )
    )


def _find_trusted_patterns(
    labelled_edges: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return trusted (pattern, kind, confidence) rows from edges with their value's kind and confidence, if known."""
    # Sum as decimals so that the result does not depend on row order.
    support = F.sum(F.col("confidence").cast("decimal(7,6)"))
    votes = labelled_edges.groupBy("pattern", "kind").agg(
        support.alias("support"), F.count_if(F.isnull("kind")).alias("n")
    )
    pattern_window = Window.partitionBy("pattern")
    rival_support = F.sum("support").over(pattern_window) - F.col("support")
    n_unknown = F.sum("n").over(pattern_window)
    penalty = (
        settings.rival_weight * rival_support
        + settings.unknown_weight * n_unknown
        + settings.prior
    )
    scored = votes.select(
        "pattern",
        "kind",
        (F.col("support") / (F.col("support") + penalty)).alias("confidence"),
    )
    return scored.filter(F.col("confidence") >= settings.min_confidence)
