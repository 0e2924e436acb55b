"""Tests for feed JSON parsing against Python's json module. All documents are synthetic, and many are malformed."""

import json
import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from larder.sources import feed
from tests.comparing import to_multiset

DAY = date(2021, 9, 1)

DATES = ['"2021-09-01"'] * 6 + [
    '"2020-02-29"',
    '"2021-02-29"',
    '"2021-9-1"',
    '" 2021-09-01"',
    '"2021-09-01\\n"',
]
DATES += [
    '"2021-09-01T00:00"',
    '"\\u0032021-09-01"',
    '"0000-01-01"',
    '"~2021-09-01"',
    '""',
    "20210901",
    "null",
    "[]",
]
IDS = ["7"] * 6 + [
    "0",
    "-0",
    "-5",
    '"7"',
    '"~7"',
    "7.0",
    "8.5",
    "1e2",
    "1E400",
    "true",
    "null",
    "[7]",
    '{"a": 7}',
]
IDS += [str(2**63 - 1), str(2**63), str(-(2**63)), "9" * 60]
EXTRA_JSON_FIELDS = [
    '"Date": "2021-01-01"',
    '"x": {"date": "2021-01-01", "product_id": 1}',
    '"note": "a \\" ] }, \\\\"',
]
EXTRA_JSON_FIELDS += [
    '"~date": 1',
    '"d\\u0061te": "2021-05-05"',
    '"": ""',
    '"message": 1',
]
NON_OBJECT_VALUES = [
    "null",
    "7",
    '"text"',
    '""',
    '"{}"',
    "[]",
    '[{"date": "2021-09-01", "product_id": 1}]',
    "false",
]

BODIES = [
    *(
        "",
        " ",
        "[]",
        " \r\n[\t] ",
        "[[]]",
        "[] []",
        "[],[]",
        "[]]",
        "[]x",
        "[1,]",
        "[,]",
        "[01]",
        "[NaN]",
        "['a']",
    ),
    *(
        '[{"date": "2021-',
        '["a\nb"]',
        '["\\x"]',
        "[1] // note",
        "﻿[]",
        "null",
        "7",
        '"message"',
        '["message"]',
    ),
    *(
        '{"message": "none"}',
        '{"message": null}',
        '{"Message": 1}',
        '{"a": {"message": 1}}',
        '{"message": 1} x',
    ),
    *(
        '{"message": 1',
        '{"\\u006dessage": 1}',
        "{message: 1}",
        "{}",
        "<html>message</html>",
        None,
    ),
]


def try_parse_json(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return ...


def get_expected_kind(body):
    if body is None:
        return None
    value = try_parse_json(body)
    if isinstance(value, list):
        return "data"
    return "message" if isinstance(value, dict) and "message" in value else "invalid"


def get_expected_parse_result(element):
    """Return the expected (reason, feed_date, product_id). The last two are None for an invalid element."""
    if not isinstance(element, dict):
        return "not_object", None, None
    feed_date = element.get("date")
    product_id = element.get("product_id")
    if feed_date is None:
        return "date_missing", None, None
    try:
        feed_date = date.fromisoformat(
            re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", feed_date)[0]
        )
    except (TypeError, ValueError):
        return "date_invalid", None, None
    if product_id is None:
        return "product_id_missing", None, None
    if type(product_id) is not int or not -(2**63) <= product_id < 2**63:
        return "product_id_invalid", None, None
    return None, feed_date, product_id


def generate_document(rng):
    def generate_element():
        if rng.random() < 0.1:
            return rng.choice(NON_OBJECT_VALUES)
        fields = [
            f'"date":{rng.choice(DATES)}' for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
        ]
        fields += [
            f'"product_id" : {rng.choice(IDS)}'
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
        ]
        fields += rng.sample(EXTRA_JSON_FIELDS, rng.choice([0, 0, 1, 2]))
        rng.shuffle(fields)
        return "{" + ", ".join(fields) + "}"

    return (
        "["
        + rng.choice([",", ",\r\n  "]).join(
            generate_element() for _ in range(rng.randrange(5))
        )
        + "]"
    )


def create_responses_df(spark, bodies):
    rows = [
        (response_id, 1, DAY, datetime(2021, 9, 2), body)
        for response_id, body in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, feed.RESPONSE_SCHEMA)


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(1)
    return [generate_document(rng) for _ in range(1500)]


def test_body_classification_matches_strict_parser(spark, documents):
    rng = random.Random(2)

    def corrupt_json(text):
        position = rng.randrange(len(text))
        return (
            text[:position]
            + rng.choice(["", "", '"', ",", "]", "}", "\\"])
            + text[position + rng.choice([0, 1, 99]) :]
        )

    bodies = BODIES + [corrupt_json(document) for document in documents]
    classified_df = create_responses_df(spark, bodies).select(
        "body", feed.classify_body(F.col("body"))
    )
    assert to_multiset(classified_df) == to_multiset(
        (body, get_expected_kind(body)) for body in bodies
    )


def test_element_parsing_matches_strict_parser(spark, documents):
    elements_df = feed.read_elements(create_responses_df(spark, documents)).filter(
        F.col("element_index").isNotNull()
    )
    valid_value_cols = [
        F.when(F.col("reason").isNull(), F.col(name))
        for name in ("feed_date", "product_id")
    ]
    assert to_multiset(
        elements_df.select("response_id", "element_index", "reason", *valid_value_cols)
    ) == to_multiset(
        (response_id, index, *get_expected_parse_result(element))
        for response_id, document in enumerate(documents)
        for index, element in enumerate(json.loads(document))
    )


def test_quarantine_preserves_invalid_elements_as_json(spark):
    invalid_elements = [
        None,
        "[text]",
        8.5,
        {"date": "~x", "tags": ['a"b', {"c": None}]},
    ]
    invalid_df = feed.get_invalid_elements(
        feed.read_elements(create_responses_df(spark, [json.dumps(invalid_elements)]))
    )
    assert [
        json.loads(row.element) for row in invalid_df.orderBy("element_index").collect()
    ] == invalid_elements


def test_parses_large_document_without_truncation(spark):
    elements = [
        {"date": "2021-09-01", "product_id": product_id} for product_id in range(50_000)
    ]
    body = json.dumps([*elements, {"note": '\\"' * 200_000}])
    parsed_df = feed.read_elements(
        feed.get_all_documents(create_responses_df(spark, [body]))
    )
    assert to_multiset(parsed_df.groupBy("reason").count()) == to_multiset(
        [(None, 50_000), ("date_missing", 1)]
    )


def test_oversized_or_deeply_nested_element_does_not_drop_valid_elements(spark):
    valid_element = '{"date": "2021-09-01", "product_id": 1}'
    deeply_nested = '[{"a]": ' * 1100 + '"[\\""' + "}]" * 1100
    edge_cases = [
        valid_element.replace("1}", "9" * 1200 + "}"),
        valid_element.replace("1}", f'2, "x": {deeply_nested}}}'),
        deeply_nested,
    ]
    long_key = "k\\n" * 40_000
    edge_cases.append(valid_element.replace("1}", f'3, "{long_key}": 0}}'))
    data_bodies = [f"[{edge_case}, {valid_element}]" for edge_case in edge_cases]
    invalid_bodies = [
        f"[{deeply_nested[:-1]}]",
        f"[{deeply_nested}], []",
        f'[{deeply_nested}], "a": []',
        f"[{deeply_nested.replace('}', ',}', 1)}]",
    ]
    invalid_bodies.append(f'[{{"{long_key}\\x": 0}}]')
    message_body = f'{{"x": {deeply_nested}, "message": null}}'
    classified_df = create_responses_df(
        spark, [*data_bodies, *invalid_bodies, message_body]
    ).select(feed.classify_body(F.col("body")))
    assert [kind for (kind,) in classified_df.collect()] == ["data"] * 4 + [
        "invalid"
    ] * 5 + ["message"]
    assert to_multiset(
        feed.read_elements(create_responses_df(spark, data_bodies)).select(
            "element_index", "product_id", "reason"
        )
    ) == to_multiset(
        [
            (0, None, "product_id_invalid"),
            (0, 2, None),
            (0, None, "not_object"),
            (0, 3, None),
            *[(1, 1, None)] * 4,
        ]
    )


def test_current_document_is_latest_valid_json_array(spark):
    earlier_ts = datetime(2021, 9, 2)
    later_ts = datetime(2021, 9, 3)
    rows = [
        (9, 1, DAY, earlier_ts, "[1]"),
        (2, 1, DAY, later_ts, "[2]"),
        (3, 1, DAY, later_ts, "[]"),
        (4, 1, DAY, later_ts, "[4"),
    ]
    current_df = feed.get_current_documents(
        spark.createDataFrame(rows, feed.RESPONSE_SCHEMA)
    )
    assert to_multiset(current_df.select("response_id")) == to_multiset([(3,)])
