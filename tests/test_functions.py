"""Tests for the column expressions in tagloom.functions."""

from datetime import date
from itertools import product

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, unix_seconds

from tagloom.functions.counters import sum_counter, exact_sum, parse_counter
from tagloom.functions.durations import duration_parts, duration_seconds
from tagloom.functions.stemming import porter_stem
from tagloom.functions.tags import distinct_tags
from tagloom.functions.times import utc_date, utc_hour_start
from tagloom.functions.words import WordRules, contains_ignoring_case
from tests import plain_porter
from tests.building import at, frame

MAX_LONG = 2**63 - 1


def apply(spark, function, values, data_type="string"):
    df = frame(spark, enumerate(values), f"position int, value {data_type}")
    return [
        row[1]
        for row in sorted(df.select("position", function(col("value"))).collect())
    ]


def assert_expected_outputs(spark, function, cases):
    assert dict(zip(cases, apply(spark, function, cases))) == cases


def test_duration_seconds(spark):
    valid = {
        "PT1H2M3S": 3723,
        "PT90M": 5400,
        "P": 0,
        "PT": 0,
        "P0D": 0,
        "P1DT2H": 93600,
        "P1W": 604800,
        "PT1M1.5S": 61,
        f"PT{MAX_LONG}S": MAX_LONG,
        "PT" + "0" * 40 + "7S": 7,
    }
    invalid = [
        "P1M",
        "pt1m",
        "",
        None,
        "PT1M\n",
        " PT1M",
        "PT1.5H",
        "PT٣S",
        "0 0 0 0 1",
    ]
    overflowing = [f"PT1M{MAX_LONG}S", f"PT{MAX_LONG + 1}S", f"P{MAX_LONG}W"]
    assert_expected_outputs(
        spark, duration_seconds, {**valid, **dict.fromkeys(invalid + overflowing)}
    )


def test_duration_parts_are_unnormalized_and_null_when_invalid(spark):
    cases = {
        "P2W3DT90M1.9S": (17, 0, 90, 1, 1474201),
        f"P{MAX_LONG}WT1S": None,
        "P1Y": None,
    }
    assert_expected_outputs(spark, duration_parts, cases)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.integers(0, MAX_LONG), min_size=50, max_size=50))
def test_formatted_duration_round_trips(spark, durations):
    texts = [
        f"P{n // 86400}DT{n // 3600 % 24}H{n // 60 % 60}M{n % 60}S" for n in durations
    ]
    assert apply(spark, duration_seconds, texts) == durations


def test_parse_counter(spark):
    invalid = [
        "",
        " 12",
        "12\n",
        "-1",
        "+1",
        "1,204",
        "12.0",
        "1e3",
        "٣",
        str(MAX_LONG + 1),
        None,
    ]
    assert_expected_outputs(
        spark,
        parse_counter,
        {"0042": 42, str(MAX_LONG): MAX_LONG, **dict.fromkeys(invalid)},
    )


def test_counter_sums_handle_nulls_and_overflow(spark):
    rows = [
        ("hidden", None),
        ("huge", MAX_LONG),
        ("huge", MAX_LONG),
        ("mixed", -5),
        ("mixed", None),
    ]
    grouped = frame(spark, rows, "kind string, n long").groupBy("kind")
    assert sorted(grouped.agg(sum_counter("n"), exact_sum("n")).collect()) == [
        ("hidden", 0, 0),
        ("huge", None, 2 * MAX_LONG),
        ("mixed", -5, -5),
    ]


def test_distinct_tags_replaces_missing_tags_with_sentinel(spark):
    sentinel = "unknown-marker"
    tag_lists = [None, [], [None], ["a", "A", "a", ""], ["a", None], [None, sentinel]]
    expected = [
        [sentinel],
        [sentinel],
        [sentinel],
        ["a", "A", ""],
        ["a", sentinel],
        [sentinel],
    ]
    assert apply(spark, distinct_tags, tag_lists, "array<string>") == expected


def test_date_and_hour_truncation_use_utc(spark):
    timestamps = [at(microseconds=-1), at(), at(-20_000, minutes=30)]
    dates = apply(spark, utc_date, timestamps, "timestamp")
    assert dates == [date(2024, 2, 29), date(2024, 3, 1), at(-20_000).date()]
    hours = apply(
        spark, lambda ts: unix_seconds(utc_hour_start(ts)), timestamps, "timestamp"
    )
    assert hours == [ts.timestamp() for ts in (at(hours=-1), at(), at(-20_000))]


def test_word_tokenization(spark):
    cases = {
        "Python3 py-thon pythons": ["pythons"],
        "c++  café 2021": ["c", "caf"],
        "The\tend of-it the": ["theend", "ofit"],
        "Course": ["course"],
    }
    assert_expected_outputs(spark, WordRules({"the", "Course"}).words, cases)


def test_keyword_is_normalized_like_a_tag(spark):
    assert_expected_outputs(
        spark, WordRules(keyword="C++ Basics").words, {"c basics python": ["python"]}
    )


def test_terms_include_bigrams_of_stems_adjacent_after_filtering(spark):
    cases = {"learning the R tutorials": ["learn", "tutori", "learn tutori"], "r": []}
    assert_expected_outputs(spark, WordRules({"the"}).terms, cases)


def test_keyword_matching_is_literal_and_ignores_only_ascii_case(spark):
    cases = {
        "xK.É+y": True,
        "k.é+": False,
        "kxÉ": False,
        "\N{KELVIN SIGN}.É+": False,
        None: None,
    }
    assert_expected_outputs(
        spark, lambda text: contains_ignoring_case(text, "k.É+"), cases
    )


def test_porter_stem_on_known_words(spark):
    pairs = """caresses:caress ponies:poni feed:feed agreed:agre plastered:plaster sing:sing
        conflated:conflat hopping:hop falling:fall filing:file happy:happi sky:sky relational:relat
        rational:ration generalizations:gener oscillators:oscil technology:technologi is:is
        adoption:adopt controlling:control sensibility:sensibl possibly:possibli"""
    assert_expected_outputs(
        spark, porter_stem, dict(pair.split(":") for pair in pairs.split())
    )


def test_porter_stem_matches_reference_implementation(spark):
    roots = [
        "",
        *"r y ay byy hop hopp fall control e ss rat adopt ox agr bl syzyg".split(),
    ]
    suffixes = [
        "",
        *plain_porter.SUFFIXES,
        *"s ies sses ed eed ing y e l at iz".split(),
    ]
    words = ["".join(parts) for parts in product(roots, suffixes, suffixes)] + [
        "ab" * 50_000 + "ing"
    ]
    assert apply(spark, porter_stem, words) == [
        plain_porter.stem(word) for word in words
    ]
