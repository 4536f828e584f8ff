"""Test parsing of demand API responses. The malformed response bodies are synthetic."""

from tests import rows
from tests.rows import body, page, report
from thermoload.runtime.scratch import materialize
from thermoload.sources import pages

VALID_BODY = body([report()])


def parse_page_records(spark, records):
    return pages.parse_pages(rows.make_df(spark, "demand_pages", records))


def test_parse_pages_requires_well_formed_json_with_data_array(spark):
    valid_bodies = [
        VALID_BODY,
        f"\n {VALID_BODY} \n",
        body([]),
        '{"x":[{}],"response":{"data":[],"total":{"a":1}}}',
    ]
    invalid_bodies = [
        None,
        "",
        "null",
        "<html></html>",
        VALID_BODY[:-1],
        VALID_BODY + "}",
        VALID_BODY + " tail",
        VALID_BODY + VALID_BODY,
        VALID_BODY + ',"x":1',
        VALID_BODY + ',"closed":true} junk',
        VALID_BODY + ',{"seal":""}]} junk',
        f"{VALID_BODY},{VALID_BODY}",
        '{}],"parts":[{},' + VALID_BODY,
        f"[{VALID_BODY}]",
        VALID_BODY.replace('"', "'"),
        VALID_BODY.replace('"100"', "NaN"),
        VALID_BODY.replace('"100"', "007"),
        VALID_BODY.replace('"100"', "tru"),
        '{"response":{"total":1}}',
        '{"response":{"data":null}}',
        '{"response":{"data":"[]"}}',
        '{"response":{"data":{"value":1}}}',
    ]
    records = [
        page(n + 1, text) for n, text in enumerate(valid_bodies + invalid_bodies)
    ]
    is_parsed = [
        objects is not None
        for objects in rows.values(parse_page_records(spark, records), "objects")
    ]
    assert is_parsed == [True] * len(valid_bodies) + [False] * len(invalid_bodies)


def test_explode_pages_skips_non_object_array_elements(spark):
    mixed_page = page(
        1, body([1, report(value=12), None, [report()], "x", {"extra": 1}])
    )
    actual = rows.collect_tuples(
        pages.explode_pages(parse_page_records(spark, [mixed_page])),
        "respondent",
        "value",
    )
    assert actual == [("PJM", "12"), (None, None)]


def test_numeric_literals_are_preserved_verbatim(spark):
    raw_json = r'{"response":{"data":[{"value": 1.50},{"value":1E3 },{"value":"\"a\":1.50,"}]}}'
    exploded_df = pages.explode_pages(parse_page_records(spark, [page(1, raw_json)]))
    assert rows.values(exploded_df, "value") == ["1.50", "1E3", '"a":1.50,']


def test_pages_are_deduplicated_by_fetch_and_offset(spark, capsys):
    records = [
        page(1, body([report(value="1")] * 2, "3"), fetch_id=9),
        page(2, body([report(value="2")] * 2, 3), fetch_id=9),
        page(3, None, fetch_id=9, http_status=None),
        page(4, body([report(value="4")], 3), fetch_id=9, page_offset=2),
        page(5, body([report(value="5")], 2), fetch_id=8),
        page(6, VALID_BODY, fetch_id=7, http_status=429),
        page(7, VALID_BODY[:-3], fetch_id=7),
    ]
    parsed_df = parse_page_records(spark, records)
    deduplicated_df = pages.explode_pages(pages.deduplicate_valid_pages(parsed_df))
    deduplicated_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert sorted(rows.values(deduplicated_df, "value")) == list("2245")
    assert sorted(rows.collect_tuples(pages.check_fetch_completeness(parsed_df))) == [
        (7, "PJM", 2, 2, 0, None, False),
        (8, "PJM", 1, 0, 1, 2, False),
        (9, "PJM", 4, 1, 3, 3, True),
    ]
    failures = rows.collect_tuples(
        pages.summarize_page_failures(parsed_df), "cause", "first_page_id"
    )
    assert sorted(failures) == [("http_error", 6), ("no_answer", 3), ("unreadable", 7)]


def test_fetch_completeness_prunes_objects_column_before_sort(spark, capsys):
    records = [
        page(1, body([report()] * 3, 4)),
        page(2, None, fetch_id=1, http_status=500),
    ]
    completeness_df = pages.check_fetch_completeness(
        materialize(parse_page_records(spark, records))
    )
    completeness_df.explain()
    post_sort_plan, pre_sort_plan = capsys.readouterr().out.rsplit(" Sort ", 1)
    assert "size(objects#" in pre_sort_plan and "objects#" not in post_sort_plan
    assert rows.collect_tuples(completeness_df) == [(1, "PJM", 2, 1, 3, 4, False)]
