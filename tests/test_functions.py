import itertools

import pytest

from studbook.catalogue import BREED_GROUPS_EXPR, WEIGHT_CLASS_EXPR
from studbook.functions.ordering import nulls_first, sort_key, sortable_number
from studbook.functions.ranges import (
    max_number,
    midpoint,
    min_number,
    mask_numbers,
    safe_long,
)
from studbook.functions.rules import matches_tag_rule, quality_reasons
from studbook.functions.sql import array_of, literal
from studbook.functions.statistics import one_decimal_mean, pearson
from studbook.functions.text import (
    canonicalize,
    jaccard,
    parse_tags,
    normalize_text,
    trim_whitespace,
)
from tests.made_up_tables import EM_SPACE, PAW, WIDE_A


@pytest.fixture
def evaluate(spark):
    """Evaluate SQL expressions over the given columns, each a scalar or a list of row values."""

    def evaluate_expressions(*expressions, **columns):
        column_exprs = [
            (
                f"explode({array_of(value)}) AS {name}"
                if isinstance(value, list)
                else f"{literal(value)} AS {name}"
            )
            for name, value in columns.items()
        ]
        return tuple(
            spark.sql(f"SELECT {', '.join(column_exprs)}")
            .selectExpr(*expressions)
            .first()
        )

    return evaluate_expressions


@pytest.mark.parametrize(
    "value", ["it's", "a\\nb", "${env:HOME}", "\0\n\xa0" + PAW, 1e300, -3, True]
)
def test_literal_round_trips_through_sql_parser(evaluate, value):
    assert evaluate("x", x=value) == (value,)


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        ("Male: 25-30; Female: 20-25", (20, 30, 25)),
        ("9 - 11.5", (9, 11.5, 10.3)),
        ("0.1 - 6.6", (0.1, 6.6, 3.4)),
        ("12-8", (8, 12, 10)),
        ("-5", (5, 5, 5)),
        (".5", (5, 5, 5)),
        ("1,200", (1, 200, 100.5)),
        ("١٢", (None, None, None)),
        ("", (None, None, None)),
        (None, (None, None, None)),
    ],
)
def test_range_is_parsed_from_all_numbers_in_text(evaluate, text, wanted):
    min_expr = min_number("text")
    max_expr = max_number("text")
    assert (
        evaluate(min_expr, max_expr, midpoint(min_expr, max_expr), text=text) == wanted
    )


@pytest.mark.parametrize(
    ("number", "wanted"),
    [
        (10.5, 11),
        (12.5, 13),
        (0.49, 0),
        (2.0**62, 2**62),
        (2.0**63, None),
        (float("inf"), None),
    ],
)
def test_safe_long_rounds_half_up_and_never_overflows(evaluate, number, wanted):
    assert evaluate(safe_long("x"), x=number) == (wanted,)


def test_mask_numbers_preserves_non_numeric_text(evaluate):
    assert evaluate(mask_numbers("text"), text="-3.5.7 to 1,2 kg") == (
        "-#.# to #,# kg",
    )


@pytest.mark.parametrize(
    ("text", "tags"),
    [
        ("Calm, Alert, alert", ["alert", "calm"]),
        (f"\tShy\xa0, {EM_SPACE}BLASÉ ", ["blasé", "shy"]),
        ("Calm,Gentle", ["calm,gentle"]),
        ("Calm,   , Bold", ["", "bold", "calm"]),
        ("Calm, ", ["calm,"]),
        ("", [""]),
        (None, []),
    ],
)
def test_parse_tags_trims_lowercases_and_deduplicates(evaluate, text, tags):
    assert evaluate(parse_tags("text"), text=text) == (tags,)


def test_trim_whitespace_is_fast_and_preserves_long_inner_whitespace(evaluate):
    text_expr = "concat(' a', repeat(' ', 300000), 'b\n')"
    assert evaluate(
        f"length({trim_whitespace(text_expr)})", normalize_text(text_expr), x=0
    ) == (300002, "a b")


@pytest.mark.parametrize(
    ("text", "groups"),
    [
        ("Marsh & Sledge/Drover|Warden", ["Marsh", "Sledge", "Drover", "Warden"]),
        ("Spitz and Primitive Types", ["Spitz", "Primitive"]),
        ("Spitz-type AND Spitz", ["Spitz"]),
        ("Moorland", ["Moorland"]),
        ("Grüand", ["Grü", ""]),
        ("scent hound", ["scent hound"]),
        ("Parlour/", ["Parlour", ""]),
        (None, None),
    ],
)
def test_compound_groups_are_split_and_canonicalized(evaluate, text, groups):
    assert evaluate(BREED_GROUPS_EXPR, breed_group=text) == (groups,)


def test_canonicalize_without_aliases_returns_token_unchanged(evaluate):
    assert evaluate(canonicalize("token", {}), token="Spitz-type") == ("Spitz-type",)


@pytest.mark.parametrize(
    ("kg", "label"),
    [(10, "Small"), (10.1, "Medium"), (25, "Medium"), (45, "Large"), (45.1, "Giant")]
    + [(None, "Unknown")],
)
def test_weight_class_upper_bound_is_inclusive(evaluate, kg, label):
    assert evaluate(WEIGHT_CLASS_EXPR, weight_metric_max_kg=kg)[0].startswith(label)


@pytest.mark.parametrize(
    ("text", "kg", "wanted"),
    [
        ("calm", 25, True),
        ("calm", 26, False),
        ("calm", None, False),
        ("calm, busy", 5, False),
    ],
)
def test_tag_rule_treats_null_guard_as_false(evaluate, text, kg, wanted):
    rule = matches_tag_rule(parse_tags("text"), ["calm"], ["busy"], "kg <= 25")
    assert evaluate(rule, text=text, kg=kg) == (wanted,)


def test_quality_reasons_preserves_rule_order_and_ignores_nulls(evaluate):
    rules = {"zebra": "x > 0", "unknown": "y > 0", "calm": "x < 0", "aardvark": "x = 1"}
    assert evaluate(quality_reasons(rules), x=1, y=None) == (["zebra", "aardvark"],)


def test_jaccard_ignores_duplicates_and_is_null_for_empty_array(evaluate):
    pairs = [
        ("array(1, 1, 2)", "array(2, 3)"),
        ("array(1)", "array_remove(array(1), 1)"),
    ]
    assert evaluate(*(jaccard(*pair) for pair in pairs), x=0) == (1 / 3, None)


def test_sort_key_matches_tuple_ordering(spark):
    texts = ["", "\0", "1", "1\0", "1.", "10", "a", WIDE_A, PAW]
    pairs = list(itertools.product(texts, texts))
    keyed_df = spark.createDataFrame(pairs, "a string, b string").selectExpr(
        sort_key("a", "b"), "*"
    )
    assert [row[1:] for row in sorted(keyed_df.collect())] == sorted(pairs)


def test_null_and_numeric_sort_keys_preserve_order(evaluate):
    text_keys = evaluate(
        *(nulls_first(literal(text)) for text in [None, "", " ", "0"]), x=0
    )
    number_keys = evaluate(
        *(sortable_number(str(n)) for n in [-(2**63), -1, 0, 9, 10, 2**63 - 1]), x=0
    )
    assert list(text_keys) == sorted(set(text_keys))
    assert list(number_keys) == sorted(set(number_keys))


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ([0.1, 6.6], 3.4),
        ([0.1, 0.2, None], 0.2),
        ([1e300, 3e300], 2e300),
        ([None], None),
    ],
)
def test_one_decimal_mean_rounds_half_up(evaluate, values, mean):
    assert evaluate(one_decimal_mean("double(x)"), x=values) == (mean,)


def test_pearson_is_null_for_constant_column(evaluate):
    negative_corr, constant_corr = evaluate(
        pearson("x", "-x"), pearson("x", "0.1d"), x=[1.0, 2.0, 4.0]
    )
    assert (negative_corr, constant_corr) == (pytest.approx(-1), None)
