"""The rate fact against hand-worked responses."""

from datetime import date, datetime

from starloom.plans.fx_fact import apply_responses

SCHEMA = "response_id bigint, request_id string, endpoint string, attempt int, http_status int, requested_at timestamp_ntz, body string"


def _response(number, quote, day, rate, status=200):
    """A made-up answer of the rate API."""
    return (number, f"r{number}", f"/rates/{quote}", 1, status, datetime(2025, 1, number), f'{{"as_of": "2025-01-0{day}", "rate": {rate}}}')


def test_revisions_apply_once_and_in_order(spark, tmp_path):
    first = [_response(1, "EUR", 1, 0.91), _response(2, "EUR", 1, '"0.910"'), _response(3, "EUR", 1, 0.92), _response(4, "JPY", 1, 150),
             _response(5, "EUR", 2, "null"), _response(6, "EUR", 1, 0.5, status=500)]
    rows = lambda responses: sorted(map(tuple, apply_responses(spark.createDataFrame(responses, SCHEMA), str(tmp_path)).collect()), key=str)
    before = rows(first)
    assert {r[1:] for r in before} == {
        ("EUR", date(2025, 1, 1), 0.92, 1, datetime(2025, 1, 1), datetime(2025, 1, 3)),
        ("JPY", date(2025, 1, 1), 150.0, 0, datetime(2025, 1, 4), datetime(2025, 1, 4))}
    assert {r[0] for r in before} == {1, 2}
    assert rows(first) == before

    after = {r[1:3]: r for r in rows(first + [_response(7, "EUR", 1, 0.91), _response(8, "EUR", 2, 0.9), _response(9, "JPY", 1, 150)])}
    keys = {r[1:3]: r[0] for r in before}
    assert after["EUR", date(2025, 1, 1)] == (keys["EUR", date(2025, 1, 1)], "EUR", date(2025, 1, 1), 0.91, 2, datetime(2025, 1, 1), datetime(2025, 1, 7))
    assert after["JPY", date(2025, 1, 1)] in before and after["EUR", date(2025, 1, 2)][0] == 3
