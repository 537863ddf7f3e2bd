import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from fxspark.operators import responses
from tests.builders import day, make_response, make_response_log, collect_sorted_rows

# Synthetic response bodies that are deliberately malformed.
INVALID_BODIES = (
    None,
    "",
    "null",
    "{}",
    '{"base": "EUR"}',
    "<html></html>",
    "[{}",
    "[{},]",
    "[{}]]",
    "[{}] trailing",
    "[{}][{}]",
    "[{}],[{}]",
    "[{}],[]]}",
    '[{}],[]],"x":[[]',
    '[{}]],"values":[[{}],[{}]',
    "[null]",
    "[{}, 1]",
    "[[]]",
    '[""]',
    "[{'base': 'EUR'}]",
    '[{"rate": NaN}]',
    '[{"rate": 01}]',
    '[{"base": "a\\x"}]',
    '[{"other": "a\tb"}]',
)


def parse_bodies(spark, *bodies):
    log_df = make_response_log(
        spark,
        [
            make_response(response_id, body)
            for response_id, body in enumerate(bodies, 1)
        ],
    )
    return collect_sorted_rows(responses.parse_rate_payloads(log_df))


def test_rejects_bodies_that_are_not_a_single_array_of_objects(spark):
    expected = [
        (n, 0, None, None, None, None, "body")
        for n in range(1, len(INVALID_BODIES) + 1)
    ]
    assert parse_bodies(spark, *INVALID_BODIES) == expected


def test_rejects_valid_body_with_error_or_missing_status(spark):
    log_df = make_response_log(
        spark,
        [make_response(1, "[{}]", status=503), make_response(2, "[{}]", status=None)],
    )
    parsed_df = responses.parse_rate_payloads(log_df)
    assert collect_sorted_rows(parsed_df, "ordinal", "error") == [(0, "status")] * 2


def test_empty_array_produces_no_rows(spark):
    assert parse_bodies(spark, "[]", " [\n] ") == []


def test_parses_rates_in_any_numeric_notation(spark):
    body = '[{"rate": 163}, {"rate": 1.63e2}, {"rate": -0.1234567890123456789}, {"rate": 1e999}]'
    assert [row[5] for row in parse_bodies(spark, body)] == [
        163,
        163,
        -0.1234567890123456789,
        math.inf,
    ]


def test_fields_with_wrong_type_parse_as_null(spark):
    bodies = (
        '[{"base": 7, "quote": "USD", "rate": "1.5"}]',
        '[{"date" :\n20250105, "quote": "USD", "rate": true}]',
        '[{"base": ["EUR"], "date": {"day": 1}, "quote": "USD", "rate": [1]}]',
        '[{"b\\u0061se": false, "quote": "USD", "rate": "NaN"}]',
        '[{"BASE": "EUR", "date": null, "quote": "USD", "meta": {"base": "EUR", "rate": 2}}]',
    )
    assert {row[2:] for row in parse_bodies(spark, *bodies)} == {
        (None, None, "USD", None, None)
    }


def test_string_fields_are_not_normalised(spark):
    body = (
        '[{"base": " eur", "date": "7", "quote": "\\u00e9\\"", "rate": 1, "rate": 2}]'
    )
    assert parse_bodies(spark, body) == [(1, 1, " eur", "7", 'é"', 2.0, None)]


def test_uses_parameters_of_first_attempt_and_body_of_first_valid_response(spark):
    def make_body(rate):
        return (
            f'[{{"base": "EUR", "date": "2025-01-05", "quote": "USD", "rate": {rate}}}]'
        )

    attempts = [
        make_response(1, make_body(1), status=500, request=9, since=day(5)),
        make_response(2, make_body(2)[:-1], request=9, quotes=["GBP"]),
        make_response(3, make_body(3), request=9, quotes=["GBP"], since=day(6)),
        make_response(4, make_body(4), request=9),
        make_response(5, None, status=None, request=10),
    ]
    answers_df = responses.get_request_answers(make_response_log(spark, attempts))
    assert collect_sorted_rows(
        responses.select_requested_history(answers_df), "request_id", "rate"
    ) == [(9, 3.0)]
    unanswered_df = responses.find_unanswered_requests(answers_df)
    assert collect_sorted_rows(unanswered_df, "request_id", "attempts") == [(10, 1)]


def test_duplicate_key_in_nested_object_nulls_only_that_field(spark):
    body = '[{"base": "EUR", "rate": 1}, {"base": {"a": 1, "a": 2}, "rate": 2}]'
    assert parse_bodies(spark, body) == [
        (1, 1, "EUR", None, None, 1.0, None),
        (1, 2, None, None, None, 2.0, None),
    ]


JSON_TOKENS = [
    *"[]{},:",
    '"base"',
    '"values"',
    '"rate"',
    "{}",
    "[]",
    "7",
    "null",
    " ",
    '{"base":"EUR"}',
]
JSON_FRAGMENT_STRATEGY = st.lists(st.sampled_from(JSON_TOKENS), max_size=7).map("".join)
RESPONSE_BODY_STRATEGY = st.builds(
    "".join,
    st.tuples(
        st.sampled_from(["[", "[{}", "[{}]", '[{"base":']),
        JSON_FRAGMENT_STRATEGY,
        st.sampled_from(["", "]", "}]"]),
    ),
)


@settings(max_examples=4, deadline=None)
@given(st.lists(RESPONSE_BODY_STRATEGY, min_size=200, max_size=200))
def test_body_validation_matches_strict_json_decoder(spark, bodies):
    def count_records(body):
        try:
            payload = json.loads(body)
        except ValueError:
            return None
        return len(payload) if all(isinstance(item, dict) for item in payload) else None

    log_df = make_response_log(
        spark,
        [
            make_response(response_id, body)
            for response_id, body in enumerate(bodies, 1)
        ],
    )
    decoded_rows = collect_sorted_rows(
        responses.decode_responses(log_df), "response_id", "records"
    )
    assert [count for _, count in decoded_rows] == [
        count_records(body) for body in bodies
    ]
