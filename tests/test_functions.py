"""Column functions tested against manually verified values."""

import random
from fractions import Fraction

import duckdb
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tastescope.functions import arrays, numbers, text, times, urls
from tastescope.plans import fields_sql
from tests.support import evaluate_column_function, table

# Each case is (URL, strict domain, heuristic domain, standard host).
URL_CASES = [
    ("http://www.example.org/a", "example.org", "example.org", "www.example.org"),
    (
        "https://sport.example.org",
        "sport.example.org",
        "ort.example.org",
        "sport.example.org",
    ),
    ("http://m.example.org/", "m.example.org", "example.org", "m.example.org"),
    ("http://auto24.example.org/", "auto24.example.org", "auto", "auto24.example.org"),
    ("http%3A%2F%2Fwww.example.org%2Fa", "example.org", "example.org", None),
    ("http://example.org./", "example.org", "example.org.", "example.org."),
    ("http://Example.org/", "Example.org", "xample.org", "Example.org"),
    ("http://www.org/", "www.org", "org", "www.org"),
    ("http://me@example.org:8080/", None, "me", "example.org"),
    ("http://example.org?q=1", None, "example.org", "example.org"),
    ("http://localhost/", None, "localhost", "localhost"),
    ("http://пример.рф/", "пример.рф", "", None),
    ("ftp://[::1]/", None, "ftp", "[::1]"),
    (None, None, "", None),
]


@pytest.mark.parametrize(
    ("rule", "position"),
    [(urls.strict_domain, 1), (urls.heuristic_domain, 2), (urls.standard_host, 3)],
)
def test_url_rules(spark, rule, position):
    expected = {case[0]: case[position] for case in URL_CASES}
    assert evaluate_column_function(spark, rule, expected) == expected


@pytest.mark.parametrize(
    ("rule", "sql"),
    [
        (urls.strict_domain, fields_sql.strict_domain),
        (urls.heuristic_domain, fields_sql.heuristic_domain),
    ],
)
def test_domain_rules_match_sql_on_random_urls(spark, rule, sql):
    rng = random.Random(5)
    schemes = ["http://", "https%3A%2F%2F", "http:/%2F", "http:/", ""]
    tokens = [
        "www.",
        "www",
        "a.",
        "sh",
        "Я",
        "ё",
        ".",
        ".",
        "-",
        "7",
        "%",
        "%2F",
        "/",
        ":",
        "\n",
    ]
    samples = [
        rng.choice(schemes) + "".join(rng.choices(tokens, k=5)) for _ in range(5_000)
    ]
    expected = duckdb.execute(
        f"SELECT url, {sql('url')} FROM unnest(?) t(url)", [samples]
    )
    assert evaluate_column_function(spark, rule, samples) == dict(expected.fetchall())


def test_strict_domain_handles_host_with_many_labels(spark):
    host = "a." * 50_000 + "example"
    expected = {f"http://{host}/": host, f"http://{host}:80/": None}
    assert evaluate_column_function(spark, urls.strict_domain, expected) == expected


def test_unknown_domain_rule_raises():
    with pytest.raises(ValueError, match="heuristic"):
        urls.get_domain_rule("fuzzy")


def test_percent_decoding(spark):
    expected = {
        "a.%D1%80%d1%84": "a.рф",
        "%2541.example": "%41.example",
        "a%D0.example": "a\ufffd.example",
        "50%off.%41": "50%off.%41",
        "a%-0.example": "a%-0.example",
        "a.example%4": "a.example%4",
    }
    assert evaluate_column_function(spark, urls.percent_decode, expected) == expected


def test_integer_parsing(spark):
    invalid = ["", " 7", "7\n", "4.5", "4.0", "1e3", "٣", "+", str(2**63), None]
    expected = {
        "007": 7,
        "+7": 7,
        "-0": 0,
        str(-(2**63)): -(2**63),
    } | dict.fromkeys(invalid)
    assert evaluate_column_function(spark, numbers.parse_integer, expected) == expected


def test_squared_ratio_ordering_matches_exact_fractions(spark):
    big = 3_037_000_501_234_567
    cases = [
        (0, 5),
        (1, 3),
        (2, 12),
        (7, 10),
        (big, 7),
        (3 * big, 63),
        (big + 1, 7),
        (-big, 7),
    ]
    cases += [(2**63 - 1, 2**63 - 1), (2**63 - 2, 2**63 - 1), (2**63 - 1, 1)]
    df = table(spark, cases, "a bigint, n bigint")
    rows = df.select(
        "a", "n", numbers.square_and_divide(F.col("a"), F.col("n"))
    ).collect()
    for a, n, key in rows:
        assert key.whole == a * a // n
        for b, m, other_key in rows:
            assert (key < other_key) == (Fraction(a * a, n) < Fraction(b * b, m))


def test_utc_text_ignores_session_time_zone(spark):
    expected = {
        0: "1970-01-01 00:00:00",
        1_710_037_800: "2024-03-10 02:30:00",
        -12_219_292_801: "1582-10-14 23:59:59",
        times.FIRST_SECOND: "0001-01-01 00:00:00",
        times.LAST_SECOND + 1: None,
        None: None,
    }
    assert (
        evaluate_column_function(spark, times.utc_text, expected, "bigint") == expected
    )


def test_log_timestamp_parsing(spark):
    expected = {
        "1709317688.138": 1709317688138,
        "1.5": 1500,
        "1.9999": 1999,
        "12": 12000,
    }
    expected |= dict.fromkeys(["1709317688138", "1.", ".5", "-1", "-", "1e3", ""])
    assert evaluate_column_function(spark, times.log_time_millis, expected) == expected


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (text.normalize, {" A\t\x0bb\u00a0C, \n": "a b\u00a0c,", None: None}),
        (
            text.strip_punctuation,
            {"E-mail,\tcafé\u00a0Ёж_1": "Email\tcafЁж_1", None: None},
        ),
        (
            text.word_tokens,
            {"Café x_1, ЁЖик abcгде": ["caf", "x_1", "ёжик", "abc", "где"]},
        ),
        (text.whitespace_tokens, {" Red,  red\n": ["red,", "red"], "": [], None: []}),
        (lambda c: text.language_tokens(c, F.lit("ru")), {"Ёж 1 hedgehog": ["ёж"]}),
        (
            lambda c: text.language_tokens(c, F.lit("RU")),
            {"Ёж 1 hedgehog": ["1", "hedgehog"]},
        ),
        (
            lambda c: text.language_tokens(c, F.lit("de"), {"de": "[a-zü]+"}),
            {"Tür 1": ["tür"]},
        ),
    ],
)
def test_text_functions(spark, function, expected):
    assert evaluate_column_function(spark, function, expected) == expected


def test_sparse_vector_preserves_precision(spark):
    vector = arrays.sparse_vector(5, F.lit([1, 4]), F.lit([1 / 3, 1e-300]))
    assert spark.range(1).select(vector).first()[0] == Vectors.sparse(
        5, [1, 4], [1 / 3, 1e-300]
    )


def test_lowercasing_ignores_turkish_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        words = evaluate_column_function(spark, text.word_tokens, ["INTRO ЁЖ"])
        normalized = evaluate_column_function(spark, text.normalize, ["İI Ё"])
    finally:
        locale.setDefault(original_locale)
    assert (words, normalized) == (
        {"INTRO ЁЖ": ["intro", "ёж"]},
        {"İI Ё": "i\u0307i ё"},
    )
