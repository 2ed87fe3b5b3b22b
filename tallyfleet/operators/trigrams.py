"""Regex search over names using an inverted trigram index.

Most regexes can only match a name that contains certain trigrams (three-character substrings). Such a regex is tested
against the names that contain its rarest one. A regex that requires none, such as "a.*b", falls back to a full scan.
Either way the result is the same as testing every name.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.functions.json_text import with_column_evaluated_once
from tallyfleet.functions.text import present, valid_regex_or_null
from tallyfleet.operators.joins import prefiltered, salted_join
from tallyfleet.operators.wildcards import WILDCARD, wildcard_join
from tallyfleet.session import run_concurrently
from tallyfleet.sources.folders import materialize
from tallyfleet.sources.tables import SnapshotTable

_NUM_INDEX_PARTITIONS = 64

# An escape sequence, a character class or any other character, with the quantifiers that follow it.
_TOKEN_PATTERN = r"(?s)(?:\\.|\[\^?\]?(?:\\.|[^\]\\])*+\]|.)(?:[*+?]|\{[0-9,]*\})*+"

# Flags, quoting, character codes, backreferences and nested classes. If any is present, no trigram counts as required.
_UNSUPPORTED_TOKEN_PATTERN = r"(?s)\A(?:\(\?|\{|\\(?![dDwWsSbB])[A-Za-z0-9]|\[.*\[)"

# Sentinels for non-literal tokens and for alternation. The sentinel characters themselves never count as literals.
_GAP, _OR = "\x00", "\x01"
_LITERAL_TOKEN_PATTERN = r"(?s)\A(?:[^.^$()\x00\x01]|\\[^A-Za-z0-9\x00\x01])\z"


def extract_trigrams(text: Column) -> Column:
    """Return the distinct trigrams in a string."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?s)(?=(...))."), 1))


def required_trigrams(regex: Column) -> Column:
    """For each top-level alternative of a valid regex, return trigrams that every match must contain, if any.

    They are extracted from the unquantified literal characters outside groups.
    """

    def consume_token(acc: Column, token: Column) -> Column:
        depth = (
            acc["depth"]
            + token.startswith("(").cast("int")
            - token.startswith(")").cast("int")
        )
        literal_or_gap = F.when(
            token.rlike(_LITERAL_TOKEN_PATTERN), F.right(token, F.lit(1))
        ).otherwise(_GAP)
        next_char = (
            F.when(depth > 0, _GAP)
            .when(token.startswith("|"), _OR)
            .otherwise(literal_or_gap)
        )
        return F.struct(
            depth.alias("depth"), F.concat(acc["text"], next_char).alias("text")
        )

    tokens = F.regexp_extract_all(regex, F.lit(_TOKEN_PATTERN), 0)
    parsed = F.aggregate(
        tokens,
        F.expr("struct(0 AS depth, '' AS text)").cast("struct<depth int, text string>"),
        consume_token,
    )
    literal_text = F.when(
        F.exists(tokens, lambda token: token.rlike(_UNSUPPORTED_TOKEN_PATTERN)), ""
    ).otherwise(parsed["text"])
    return F.transform(
        F.split(literal_text, _OR),
        lambda text: F.filter(
            extract_trigrams(text), lambda trigram: ~trigram.contains(_GAP)
        ),
    )


def with_required_trigrams(searches: DataFrame) -> DataFrame:
    """Return the distinct valid regexes in search_text, with their `pattern` and required trigrams (`requires`)."""
    distinct_searches = searches.select("search_text").distinct()
    valid_searches = distinct_searches.withColumn(
        "pattern", valid_regex_or_null(F.col("search_text"))
    ).filter(present("pattern"))
    return with_column_evaluated_once(
        valid_searches, "requires", required_trigrams(F.col("search_text"))
    )


@dataclass(frozen=True)
class TrigramIndex:
    """An inverted index: distinct names, a posting for each of their trigrams, and the `name_count` of each trigram."""

    names: DataFrame
    postings: DataFrame
    frequencies: DataFrame

    @classmethod
    def of(
        cls, instances: DataFrame, regexes: DataFrame | None = None
    ) -> "TrigramIndex":
        """Index an instance catalog, or for one-off use only the part needed by `regexes` from `with_required_trigrams`."""
        names = instances.select("instance")
        postings = names.select(
            F.explode(extract_trigrams(F.col("instance"))).alias("trigram"), "instance"
        )
        if regexes is not None:
            query_trigrams = regexes.select(
                F.explode(F.flatten("requires")).alias("trigram")
            )
            postings = prefiltered(postings, query_trigrams, ["trigram"])
        return cls(
            names,
            postings,
            postings.groupBy("trigram").agg(F.count("*").alias("name_count")),
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TrigramIndex":
        """Load the index most recently saved to `path`."""
        tables = _get_index_tables(spark, path)
        if not all(table.commits() for table in tables):
            raise FileNotFoundError(f"no finished index at {path}")
        return cls(*[table.read() for table in tables])

    def save(self, path: str) -> "TrigramIndex":
        """Write the index, with the postings partitioned by trigram hash, and return the stored copy."""
        spark = self.names.sparkSession
        index_dfs = (
            self.names,
            self.postings.withColumn("folder", _folder()),
            self.frequencies,
        )
        writes = [
            partial(table.replace, df)
            for table, df in zip(_get_index_tables(spark, path), index_dfs)
        ]
        return TrigramIndex(*run_concurrently(spark, *writes))

    def matches(self, regexes: DataFrame) -> DataFrame:
        """Pair each search_text from `with_required_trigrams` with every instance name that contains a match."""
        # Unlike regexp_like, regexp_instr compiles a pattern only when it differs from the previous row's.
        matched = self.candidates(regexes).filter(
            F.regexp_instr("instance", "pattern") > 0
        )
        return matched.select("search_text", "instance")

    def candidates(self, regexes: DataFrame) -> DataFrame:
        """Return the distinct (regex, instance) pairs to test, using partition pruning on a stored index."""
        regex_cols = ["search_text", "pattern"]
        is_indexable = F.forall("requires", lambda trigrams: F.size(trigrams) > 0)
        rarest_trigram = F.min_by(
            "trigram", F.struct(F.zeroifnull("name_count"), "trigram")
        ).alias("trigram")
        lookup_trigrams = (
            regexes.filter(is_indexable)
            .select(*regex_cols, F.posexplode("requires").alias("alternative", "runs"))
            .withColumn("trigram", F.explode("runs"))
            .join(self.frequencies, "trigram", "left")
            .groupBy(*regex_cols, "alternative")
            .agg(rarest_trigram)
            .groupBy(*regex_cols)
            .agg(F.sort_array(F.collect_set("trigram")).alias("chosen"))
            .withColumn("trigram", F.explode("chosen"))
        )
        postings = self.postings
        full_scan_regexes = regexes.filter(~is_indexable).withColumn(
            "instance_scope", F.lit(WILDCARD)
        )
        if "folder" in postings.columns:
            lookup_trigrams = materialize(lookup_trigrams)
            postings = postings.filter(
                F.col("folder").isin(
                    lookup_trigrams.agg(F.collect_set(_folder())).first()[0]
                )
            )
            full_scan_regexes = full_scan_regexes.filter(
                F.lit(not full_scan_regexes.isEmpty())
            )
        # Deduplicate names found through several alternatives by keeping only the first matching trigram.
        is_first_match = F.filter(
            "chosen", lambda trigram: F.col("instance").contains(trigram)
        )[0] == F.col("trigram")
        index_candidates = salted_join(
            postings, lookup_trigrams, ["trigram"], by=["instance"]
        ).filter(is_first_match)
        scan_candidates = wildcard_join(full_scan_regexes, self.names, ["instance"])
        return index_candidates.select(*regex_cols, "instance").union(
            scan_candidates.select(*regex_cols, "instance")
        )


def _folder() -> Column:
    return F.pmod(F.xxhash64("trigram"), F.lit(_NUM_INDEX_PARTITIONS)).cast("int")


def _get_index_tables(spark: SparkSession, path: str) -> list[SnapshotTable]:
    postings_schema = "trigram STRING, instance STRING, folder INT"
    return [
        SnapshotTable(spark, f"{path}/names", "instance STRING"),
        SnapshotTable(
            spark, f"{path}/postings", postings_schema, ["folder"], ["trigram"]
        ),
        SnapshotTable(
            spark, f"{path}/frequencies", "trigram STRING, name_count BIGINT"
        ),
    ]
