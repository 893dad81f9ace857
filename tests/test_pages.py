"""Tests for parsing raw API responses. The malformed bodies are synthetic."""

from decimal import Decimal

from tests.builders import count, make_source_df, make_response
from tests.comparison import rows
from tillbook.jobs.intake import ingest_documents, validate_responses
from tillbook.quality.fetching import audit_fetch_runs, profile_fields
from tillbook.sources.pages import classify_responses
from tillbook.storage.table import StoredTable

CLASSIFICATION_CASES = [
    ("page", None, "no_body", 0),
    ("page", " \t\r\n", "blank", 0),
    ("page", "<html>[]</html>", "malformed", 0),
    ("page", '[{"id": "1"}, {"id"', "malformed", 0),
    ("page", "[1] junk", "malformed", 0),
    ("page", "[1]]", "malformed", 0),
    ("page", "[1],[2]", "malformed", 0),
    ("page", "[1,]", "malformed", 0),
    ("page", "[NaN]", "malformed", 0),
    ("page", "[{'id': 1}]", "malformed", 0),
    ("page", " [ ] ", "empty", 0),
    ("page", '[{"id": 1, "id": 2}, null, 3]', "documents", 3),
    ("page", '{"code": 401, "id": "0"}', "error", 0),
    ("page", '{"metadata": {"total": 5}}', "error", 0),
    ("page", '"[1]"', "error", 0),
    ("page", "null", "error", 0),
    ("count", '{"metadata": {"total": 0}}', "count", 0),
    ("count", '{"metadata": {"total": 5.5}}', "error", 0),
    ("count", '{"metadata": {"total": 5}, "data": [', "malformed", 0),
    ("count", "[1]", "error", 0),
]


def test_classifies_and_quarantines_responses(spark, target):
    responses = [
        make_response(i, body, kind=kind)
        for i, (kind, body, *_) in enumerate(CLASSIFICATION_CASES)
    ]

    validate_responses(make_source_df(spark, "api_pages", responses[:5]), target)
    classified_df = validate_responses(
        make_source_df(spark, "api_pages", responses), target
    )

    assert [row[3:] for row in rows(classified_df)] == [
        case[2:] for case in CLASSIFICATION_CASES
    ]
    quarantined_df = StoredTable(spark, f"{target}/quarantine/responses").read()
    assert rows(quarantined_df, "response_id", "body", "verdict") == [
        (i, body, verdict)
        for i, (_, body, verdict, _) in enumerate(CLASSIFICATION_CASES)
        if verdict in ("no_body", "malformed", "error")
    ]


def test_unparseable_field_becomes_null_without_affecting_others(spark, target):
    body = """[
        {"id": "1", "date": "soon", "totalPaid": 12345678901234.5678, "client": "Ana",
         "items": [7, {"name": "CABLE", "price": "1,5", "quantity": "2.5", "total": true}]},
        {"id": 2, "date": "2025-10-08", "totalPaid": {}, "items": {"name": "CABLE"}},
        {"id": "2.5"}, {"id": null}, {}, "3"
    ]"""
    invoices_df = ingest_documents(
        make_source_df(spark, "api_pages", [make_response(1, body)]), "invoices", target
    )

    first, second = invoices_df.orderBy("id").collect()
    assert (first.date, first.client) == (None, None)
    assert first.totalPaid == Decimal("12345678901234.5678")
    assert first["items"] == [None, ("CABLE", None, Decimal("2.5"), None)]
    assert (str(second.date), second.totalPaid, second["items"]) == (
        "2025-10-08",
        None,
        None,
    )


def test_audit_reports_missing_pages(spark):
    responses = [
        count(1, 100),
        make_response(2, [{}], start=0),
        make_response(3, [], start=30),
        make_response(4, None, start=60, status=None),
        make_response(5, [{}], start=60),
        make_response(6, [{}], run=2),
    ]
    audit = audit_fetch_runs(make_source_df(spark, "api_pages", responses))

    assert rows(audit.missing_pages) == [(1, "invoices", 30), (1, "invoices", 90)]
    assert rows(audit.listings) == [
        (1, "invoices", 5, 1, 4, 2, 30, "incomplete"),
        (2, "invoices", 1, 0, None, None, None, "no_count"),
    ]


def test_profile_counts_raw_json_types(spark):
    body = '[{"a": 1, "a": "1"}, {"a": 1e3, "A": null}, {"a": true}, {}, 5]'

    profile_df = profile_fields(
        make_source_df(spark, "api_pages", [make_response(1, body)])
    )

    assert rows(profile_df.drop("resource")) == [
        ("A", "null", 1, 3),
        ("a", "boolean", 1, 1),
        ("a", "number", 1, 1),
        ("a", "string", 1, 1),
    ]
