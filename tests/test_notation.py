"""Tests for parsing random, malformed and very long equations and scripts. All inputs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tallybox.functions.sql_text import extract_predicate_groups
from tallybox.plans import equations, values
from tests.support import awkward, plain_equations
from tests.support.build import SUM_WHERE, make_equation_rows, write_table
from tests.support.compare import assert_same_rows, collect_dicts

_OPERANDS = ["A1", "A2", "A3", "A5", "A£41", "AU6Q", "Gone1", "A1", "A2", "2", "0.5"]
_BRACKET_PAIRS = [
    ("(", ")"),
    ("(", ")"),
    ("[", "]"),
    ("{", "}"),
    ("[ CountryGroup : ZONE14 (", ") ]"),
]
_NOISE_TOKENS = [*"()[]{}+-:.<>?", "BSOC", "HSBB", "CountryGroup", "A1", "7", "\u00a0"]


def _random_tokens(rng, max_depth):
    tokens = []
    for _ in range(rng.randint(1, 3)):
        if max_depth and rng.random() < 0.4:
            opening, closing = rng.choice(_BRACKET_PAIRS)
            tokens += [
                *opening.split(),
                *_random_tokens(rng, max_depth - 1),
                *closing.split(),
            ]
        else:
            tokens.append(rng.choice(_OPERANDS))
        tokens.append(rng.choice("++--*/"))
    return tokens[:-1]


def _random_equation(rng):
    tokens = _random_tokens(rng, rng.randint(1, 3))
    for _ in range(rng.choice([0, 0, 1, 2])):
        index = rng.randrange(len(tokens) + 1)
        tokens[index : index + rng.randint(0, 1)] = rng.sample(
            _NOISE_TOKENS, rng.randint(0, 1)
        )
    return "".join(token + rng.choice(["", " ", " ", "\t", "\r\n"]) for token in tokens)


@pytest.fixture(scope="module")
def random_dir(spark, tmp_path_factory):
    rng = random.Random(11)
    equation_texts = [_random_equation(rng) for _ in range(2500)]
    equation_texts += [
        " - ".join(["(A1 + A2)"] * 1500),
        "(" * 200 + "A1 - 1" + ")" * 200,
        "A1 - " * 3000,
    ]
    input_dir = tmp_path_factory.mktemp("random")
    for table_name in ("box_mapping", "country_groups"):
        write_table(input_dir, table_name, awkward.TABLES[table_name])
    write_table(input_dir, "box_positions", awkward.TABLES["box_positions"][:150])
    write_table(
        input_dir,
        "equation_list",
        make_equation_rows(
            (f"case {n}", text) for n, text in enumerate(equation_texts)
        ),
    )
    return str(input_dir)


@pytest.mark.parametrize(
    "query",
    [
        equations.validate_equations,
        equations.decompose_equations,
        values.medium_aggregate_values,
        values.equation_arithmetic_values,
    ],
)
def test_regex_parsing_matches_recursive_parser(spark, random_dir, query):
    expected = list(getattr(plain_equations, query.__name__)(random_dir))
    assert_same_rows(collect_dicts(query(spark, random_dir)), expected)


def test_script_parsing_handles_many_predicates_and_long_literals(spark):
    box_codes = [f"A{n}" for n in range(20_000)]
    label = "it's; " * 50_000
    predicates = " OR ".join(f"boxc = '{code}'" for code in box_codes)
    script = (
        f"{SUM_WHERE}({predicates}) AND (mcy = '" + label.replace("'", "''") + "');"
    )
    groups_df = spark.createDataFrame([(script,)], "script string").select(
        F.inline(extract_predicate_groups("script"))
    )
    assert collect_dicts(groups_df) == [
        {"column_name": "boxc", "values": box_codes},
        {"column_name": "mcy", "values": [label]},
    ]
