"""Trigram index search returns the same matches as a full scan while evaluating and reading far fewer rows."""

import random

import pytest
from pyspark.sql import functions as F

from tallyfleet.operators.trigrams import TrigramIndex, with_required_trigrams
from tallyfleet.plans.requests import answer_instance_requests, build_search_index
from tallyfleet.plans.requests_sql import ANSWER_INSTANCE_REQUESTS
from tests.compare import assert_tables_equal, records, run_sql
from tests.made_up import make_df
from tests.scans import get_scan_metric, new_session_with_conf

REGEX_FRAGMENTS = [
    *"abc" * 6,
    "abc",
    "cab",
    "a.b",
    "😀",
    *".*+?|()^$]",
    "(ab|c)",
    "[ab]",
    "[^|]",
    "[](]",
    "[a[b]]",
]
REGEX_FRAGMENTS += [
    "{2}",
    "{0,1}",
    r"\.",
    r"\|",
    r"\\",
    r"\w",
    r"\b",
    r"\x61",
    r"\1",
    r"\Qa|b\E",
]
REGEX_FRAGMENTS += ["(?i)", "(?!a)", "(?x) ", "\x00", "\x01", "\n"]


def make_search_patterns_df(spark, *patterns):
    return with_required_trigrams(
        make_df(spark, "search_text STRING", [(pattern,) for pattern in patterns])
    )


def test_extracts_required_trigrams_from_regex(spark):
    expected = {
        r"^http\.": [["htt", "ttp", "tp."]],
        "hit|miss": [["hit"], ["mis", "iss"]],
        "colou?r.*bars?": [["col", "olo", "bar"]],
        "(abc|xyz)+end[|]of": [["end"]],
        "ab(c)|(d)efg": [[], ["efg"]],
        "(?i)calls": [[]],
        "": [[]],
    }
    actual = records(make_search_patterns_df(spark, *expected, "invalid("))
    assert {row["search_text"]: row["requires"] for row in actual} == expected


@pytest.mark.parametrize("is_stored", [False, True])
def test_index_matches_full_scan_for_random_patterns(spark, tmp_path, is_stored):
    rng = random.Random(0)
    alphabet = [*"abc" * 8, "abc", *"A.|\\(]😀\n\x00\x01"]
    names = {"".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(1500)}
    catalog = make_df(spark, "instance_catalog", [(name,) for name in names])
    patterns_df = make_search_patterns_df(
        spark,
        *(
            "".join(rng.choices(REGEX_FRAGMENTS, k=rng.randint(0, 7)))
            for _ in range(2500)
        ),
    )
    index = (
        TrigramIndex.of(catalog).save(str(tmp_path))
        if is_stored
        else TrigramIndex.of(catalog, patterns_df)
    )
    full_scan_df = patterns_df.join(catalog, F.regexp_like("instance", "pattern"))
    assert_tables_equal(
        index.matches(patterns_df), full_scan_df.select("search_text", "instance")
    )
    assert patterns_df.filter("forall(requires, runs -> size(runs) > 0)").count() > 200


def test_search_prunes_candidates_and_scanned_postings(spark, tmp_path):
    session = new_session_with_conf(spark, adaptive_enabled=False)
    catalog = session.range(20_000).selectExpr(
        "'http.' || left(md5(string(id)), 8) || '.calls' AS instance"
    )
    index = TrigramIndex.of(catalog).save(str(tmp_path))
    patterns_df = make_search_patterns_df(
        session, r"^http\.cfcd.*calls$", "c4ca42|c81e72"
    )
    assert index.matches(patterns_df).count() == 3
    assert index.candidates(patterns_df).count() < 20_000 / 100
    assert get_scan_metric(index.matches(patterns_df)) < index.postings.count() / 10


def test_requests_are_served_from_stored_index(spark, data_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        answer_instance_requests(spark, str(data_dir), index_dir=str(tmp_path))
    build_search_index(spark, str(data_dir), str(tmp_path))
    responses = answer_instance_requests(spark, str(data_dir), index_dir=str(tmp_path))
    assert_tables_equal(responses, run_sql(ANSWER_INSTANCE_REQUESTS, data_dir))
