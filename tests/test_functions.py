"""Example-based and property-based tests for column expressions."""

import random
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from quarterbook.functions import money, periods, tax_id, text
from quarterbook.functions.claims import heading_role, is_claim
from quarterbook.functions.html import anchor_hrefs, decode_entities
from tests import brute_force as plain
from tests import support

hypothesis_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def apply_to_values(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function("value")).collect()]


def assert_maps(spark, function, cases, data_type="string"):
    assert dict(zip(cases, apply_to_values(spark, function, cases, data_type))) == cases


def test_default_grouped_and_strict_amount_parsers(spark):
    cases = {
        "1.234,56": ("1234.56", "1234.56", "1234.56"),
        "1234.56": ("1234.56", "123456", "1234.56"),
        "1,234.56": ("1.23456", "1.23456", "1.23456"),
        "1.234.567": (None, "1234567", None),
        "-10,5": ("-10.5", "-10.5", "-10.5"),
        "1e3": ("1000", "1000", None),
        "+,5": ("0.5", "0.5", None),
        "5.": ("5", "5", "5"),
        "\N{NO-BREAK SPACE}7\t": ("7", "7", None),
        "7\n": ("7", "7", None),
        "-0,000005": ("-0.00001", "-0.00001", "-0.00001"),
        "9999999999999,999994": ("9999999999999.99999",) * 3,
        "9999999999999,999995": (None, None, None),
        "1e-999999999": ("0", "0", None),
        "0e99": ("0", "0", None),
        "1e999999999999": (None, None, None),
    }
    non_numeric = [
        None,
        "",
        "-",
        ",",
        "NaN",
        "inf",
        "1,,5",
        "1 0",
        "5d",
        "\x015",
        "\N{FULLWIDTH DIGIT ONE}",
    ]
    cases |= dict.fromkeys(non_numeric, (None, None, None))
    for i, parse in enumerate(
        (money.parse_amount, money.parse_grouped_amount, money.parse_strict_amount)
    ):
        assert_maps(
            spark,
            parse,
            {raw: values[i] and Decimal(values[i]) for raw, values in cases.items()},
        )


@hypothesis_settings
@given(values=st.lists(st.text("0159.,-+e ", max_size=8), min_size=150, max_size=150))
def test_parse_amount_matches_python_reference(spark, values):
    assert apply_to_values(spark, money.parse_amount, values) == [
        plain.amount(value) for value in values
    ]


def test_format_amount_uses_five_decimal_places(spark):
    cases = {
        0.0: "0.00000",
        1234567.5: "1234567.50000",
        163.2993161855452: "163.29932",
        1e15: f"{10**15}.00000",
    }
    assert_maps(spark, money.format_amount, cases, "double")


def test_percent_growth_avoids_double_rounding(spark):
    rng = random.Random(1)
    unscaled_pairs = [
        (200_000, 200_010),
        (200_000, 199_990),
        (1, 10**18 - 1),
        (10**18 - 1, 1),
        (5, 5),
    ]
    unscaled_pairs += [(2 * 10**17 + 1, 2 * 10**17 + 1 + 10**13)]
    unscaled_pairs += [
        tuple(rng.randrange(1, 10 ** rng.randint(1, 18)) for _ in "ab")
        for _ in range(300)
    ]
    rows = [
        tuple(Decimal(value).scaleb(-5) for value in pair) for pair in unscaled_pairs
    ]
    df = spark.createDataFrame(
        [*rows, (Decimal(0), Decimal(1))], "a decimal(18,5), b decimal(18,5)"
    )
    *growth, growth_from_zero = (
        row[0] for row in df.select(money.percent_growth("a", "b")).collect()
    )
    for (earlier, later), percent in zip(unscaled_pairs, growth):
        basis_points = int(
            Fraction(abs(later - earlier) * 10_000, earlier) + Fraction(1, 2)
        )
        assert percent * 100 == (basis_points if later > earlier else -basis_points)
    assert growth_from_zero is None


def test_validate_tax_id_returns_expected_status(spark):
    # Synthetic tax IDs.
    cases = {
        "00000001000136": "valid",
        "00.000.002/0001-80": "valid",
        " 00000004000170\n": "valid",
        "00000007000103": "valid",
        "00000004000199": "check_digit",
        "00000001000137": "check_digit",
        "00000000000000": "all_equal",
        "1000136": "length",
        "000000010001360": "length",
        "isento": "missing",
        None: "missing",
    }
    cases |= {
        plain.with_check_digits(f"{i * 7919:012d}"): "valid" for i in range(1, 200)
    }
    df = spark.createDataFrame([(value,) for value in cases], "raw string")
    status_df = df.withColumn("digits", tax_id.normalize_tax_id("raw")).select(
        "raw", tax_id.validate_tax_id("digits")
    )
    assert dict(status_df.collect()) == cases


def test_period_is_extracted_from_deepest_matching_path_segment(spark):
    cases = {
        "2025/3t2025/a.csv": "3t2025",
        "1T2024/2T2025.csv": "2T2025",
        "1T2024_2T2025.csv": "1T2024",
        "4T2023/1T2024_2T2025/x/y\nz/a.csv": "1T2024",
        "1T2024/a\nb/54T20259": "4T2025",
        "5T2025.csv": "",
        "1T/2025": "",
    }
    assert_maps(spark, periods.path_tag, cases)


def test_parse_date_accepts_only_iso_and_day_first_formats(spark):
    cases = {
        "2020-03-05": date(2020, 3, 5),
        "05/03/2020": date(2020, 3, 5),
        "29/02/2024": date(2024, 2, 29),
    }
    invalid = [
        "5/3/2020",
        "20200305",
        "31/02/2020",
        "2020-03-05 ",
        "2020-03-05\n",
        "0000-01-01",
        "2020",
        "",
        None,
    ]
    assert_maps(spark, periods.parse_date, cases | dict.fromkeys(invalid))


def test_utc_day_ignores_session_time_zone(spark):
    cases = {
        datetime(2025, 1, 1, 0, 30, tzinfo=UTC): date(2025, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC): date(1969, 12, 31),
    }
    with support.settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        assert_maps(spark, periods.utc_day, cases, "timestamp")


def test_strip_removes_unicode_whitespace_and_trim_removes_only_spaces(spark):
    whitespace = {chr(code) for code in range(0x3001) if chr(code).isspace()}
    assert set(text.WHITESPACE) == whitespace - set("\x1c\x1d\x1e\x1f")
    assert_maps(
        spark,
        text.strip,
        {
            f"{text.WHITESPACE}à b{text.WHITESPACE}": "à b",
            "à": "à",
            " ": "",
            None: None,
        },
    )
    assert_maps(spark, text.trim_to_null, {" \ta ": "\ta", "  ": None})


def test_headers_are_normalized_and_mapped_to_roles(spark):
    headers = [
        "Descrição",
        "REG_ANS",
        "Vl. Saldo Final (R$)",
        "VL SALDO ﬁNAL",
        "Nº ²",
        "ＲＥＧ ＡＮＳ",
        "Łódź",
        "",
        None,
    ]
    assert_maps(
        spark,
        text.normalize_key,
        {header: plain.normalized(header) for header in headers},
    )
    assert_maps(
        spark,
        heading_role,
        {plain.normalized(header): plain.role(header) for header in headers},
    )


def test_is_claim_requires_both_keywords(spark):
    cases = {
        "Despesas com Eventos": True,
        "SINISTROS\n- despesa": True,
        f"despesa {'x' * 100_000} evento": True,
        "Despesas administrativas": False,
        "Déspesa com evento": False,
        None: None,
    }
    assert_maps(spark, is_claim, cases)


def test_links_are_extracted_only_from_anchor_href_attributes(spark):
    cases = {
        """<a href="a"><A HREF='b'><a href=c/><a\nhref = " d " x>""": [
            "a",
            "b",
            "c/",
            " d ",
        ],
        """<a data-href="no" title="href='no' >" href="yes">""": ["yes"],
        """<a href=""><a href><a name=x><abbr href="no"><link href="no">""": [],
        """<!-- <a href="no"> --><a href="yes"><!-- <a href="no">""": ["yes"],
        """<SCRIPT>x = '<a href="no"> <!--'</script><a href="yes">""": ["yes"],
        """<img alt="<a href='no'>"> 1 < 2 <a href="it's">""": ["it's"],
        f"""<a title="{"x" * 200_000}" href="long">{"<p>" * 50_000}""": ["long"],
        None: None,
    }
    assert_maps(spark, anchor_hrefs, cases)


def test_html_entities_are_decoded_once(spark):
    cases = {
        "a&amp;b": "a&b",
        "&amp;amp;": "&amp;",
        "&#47;&#x2F;&sol;&ccedil;": "///ç",
        "?a&copy=2": "?a&copy=2",
    }
    assert_maps(
        spark,
        lambda name: decode_entities(col(name)),
        cases | {"&nothing;": "&nothing;", None: None},
    )
