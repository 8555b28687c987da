"""Test the source readers on hand-written input. The malformed JSON and HTML are synthetic."""

import json
import random

import pytest

from tests.support import brute_force
from tests.support.awkward import build_result_page
from tests.support.tables import assert_rows_equal, make_timestamp, table
from wardlake.plans.ingest import load_allowlist
from wardlake.plans.responses import quarantine_failed_responses
from wardlake.plans.streams import stream_unpack_responses
from wardlake.sinks.store import Store
from wardlake.sources import lists, responses
from wardlake.sources.dataset import Dataset
from wardlake.sources.landing import Landing
from wardlake.sources.lookups import extract_result_rows
from wardlake.sources.result_pages import parse_page

VALID_RESPONSE = json.dumps(
    {"code": 0, "data": {"data": [{responses.ALERT_KEYS["event_id"]: "A1"}]}}
)
EXPECTED_OUTCOMES = {
    VALID_RESPONSE: None,
    f" \n{VALID_RESPONSE}\t": None,
    '{"data": {"data": []}, "code": -0.0, "_seal": {"a": 1}, "damage": 1}': None,
    None: "empty",
    "": "empty",
    " ": "malformed",
    "null": "malformed",
    "<html>log in</html>": "malformed",
    VALID_RESPONSE[:-1]: "malformed",
    f"{VALID_RESPONSE} trailing": "malformed",
    f"{VALID_RESPONSE}]}}": "malformed",
    f'{VALID_RESPONSE},{{"_seal":1}}': "malformed",
    f"[{VALID_RESPONSE}]": "malformed",
    VALID_RESPONSE.replace('"', "'"): "malformed",
    VALID_RESPONSE.replace("A1", "A\\q"): "malformed",
    VALID_RESPONSE.replace('"A1"', "NaN"): "malformed",
    VALID_RESPONSE.replace('"A1"', "01.5"): "malformed",
    VALID_RESPONSE.replace('"A1"', "{1.5: 2}"): "malformed",
    VALID_RESPONSE.replace('"code": 0', '"code": 0.5'): "refused",
    VALID_RESPONSE.replace('"code": 0', '"code": "0"'): "refused",
    VALID_RESPONSE.replace('"code": 0', '"code": false'): "refused",
    VALID_RESPONSE.replace('"code": 0', '"Code": 0'): "refused",
    '{"code": 1, "data": 0}': "refused",
    "{}": "refused",
    '{"code": 0, "data": 0}': "no_list",
    '{"code": 0, "data": {"data": {}}}': "no_list",
    '{"code": 0, "data": {"data": "[]"}}': "no_list",
    '{"data": {"data": [{}, 5, {}]}, "code": 0}': "no_list",
    '{"code": 0, "data": {"data": [{}, null]}}': "no_list",
}


def unpack_responses(raw_df, feed):
    return responses.records(responses.open_responses(raw_df, feed), feed)


def test_failed_responses_have_a_failure_reason_and_yield_no_records(spark):
    rows = [
        (response_id, "alert", make_timestamp("10:00"), body)
        for response_id, body in enumerate(EXPECTED_OUTCOMES)
    ]
    raw_df = table(spark, "feed_responses", rows * 2)
    parsed_df = responses.open_responses(raw_df)
    failed_df = responses.filter_failed_responses(parsed_df).select(
        "response_body", "reason"
    )
    assert_rows_equal(
        failed_df,
        [(body, reason) for body, reason in EXPECTED_OUTCOMES.items() if reason],
    )
    assert_rows_equal(
        responses.records(parsed_df, "alert").select("event_id"), [("A1",), ("A1",)]
    )


def test_json_values_of_any_type_are_read_as_strings(spark):
    record = {"id": 7, "sip": " x ", "type": True, "payload": {"a": [1]}, "more": 1}
    body = json.dumps(
        {"desc": "query update success.", "list": [record, {"id": None}]}, indent=2
    )
    raw_df = table(
        spark, "feed_responses", [(1, "sensor", make_timestamp("10:00"), body)]
    )
    records_df = unpack_responses(raw_df, "sensor")
    assert_rows_equal(
        records_df.select("record_no", "event_id", "src_ip", "category", "payload"),
        [(1, "7", " x ", "true", '{"a":[1]}'), (2, None, None, None, None)],
    )


@pytest.mark.parametrize(
    ("feed", "envelope", "keys"),
    [
        ("alert", '{"code": 0e3, "data": {"data": [%s]}}', responses.ALERT_KEYS),
        ("audit", '{"data": {"data": [%s]}, "code": 0}', responses.AUDIT_KEYS),
        ("sensor", '{"desc": "update success", "list": [%s]}', responses.SENSOR_KEYS),
    ],
)
def test_numeric_literals_preserve_original_formatting(spark, feed, envelope, keys):
    numbers = ["116.40", "0.00050", "1e3", "12345678.90", "-0", "-1.5E+07", "9" * 40]
    expected_by_literal = {text: text for text in [*numbers, '{"a":[1.50,2]}']}
    expected_by_literal |= {
        json.dumps(text): text for text in [": 1.50,", '{"a": 1.50}', "\\" * 50_001]
    }
    records_json = ",".join(
        f'{{"{keys["src_ip"]}" :\n{literal} }}' for literal in expected_by_literal
    )
    raw_df = table(
        spark,
        "feed_responses",
        [(1, feed, make_timestamp("10:00"), envelope % records_json)],
    )
    assert_rows_equal(
        unpack_responses(raw_df, feed).select("record_no", "src_ip"),
        enumerate(expected_by_literal.values(), 1),
    )


@pytest.mark.parametrize("job", [quarantine_failed_responses, stream_unpack_responses])
def test_empty_and_misnamed_files_are_quarantined(spark, tmp_path, job):
    responses_dir = tmp_path / "responses"
    responses_dir.mkdir()
    (responses_dir / "alert-100-1.json").touch()
    for name in (
        "Alert-100-2.json",
        "alert-1706608800000-3.json",
        "alert-100-4.json",
        "alert",
    ):
        (responses_dir / name).write_text(VALID_RESPONSE)
    store = Store(spark, str(tmp_path / "out"))
    job(spark, str(tmp_path), output=store.root)
    (responses_dir / "audit-400-5.json").touch()
    job(spark, str(tmp_path), output=store.root)
    assert_rows_equal(
        store.failed_responses.read().selectExpr(
            "greatest(response_id, 0)", "feed", "reason"
        ),
        [
            (1, "alert", "empty"),
            (2, "Alert", "unknown_feed"),
            (0, "alert-1706608800000-3.json", "bad_name"),
            (0, "alert", "bad_name"),
            (5, "audit", "empty"),
        ],
    )


def test_batch_and_streaming_reads_of_response_files_match(spark, tmp_path):
    responses_dir = tmp_path / "responses"
    responses_dir.mkdir()
    (
        responses_dir / f"alert-{make_timestamp('10:00').timestamp():.0f}-12.json"
    ).write_text(VALID_RESPONSE.replace(" ", "\n"))
    (responses_dir / "notes.txt").write_text("not a response")
    expected = [(12, make_timestamp("10:00"), "A1")]
    columns = ["response_id", "polled_at", "event_id"]
    batch_df = Dataset(spark, str(tmp_path)).feed("responses")
    assert_rows_equal(unpack_responses(batch_df, "alert").select(columns), expected)

    stream_df = Landing(spark, str(tmp_path)).stream("responses")
    writer = unpack_responses(stream_df, "alert").writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/state"
    ).awaitTermination()
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out").select(columns), expected)


def test_newline_only_file_is_an_empty_response(spark, tmp_path):
    (tmp_path / "audit-0-1.json").write_text("\n")
    parsed_df = responses.open_responses(
        responses.read_response_files(spark, str(tmp_path))
    )
    assert_rows_equal(
        responses.filter_failed_responses(parsed_df).select("response_id", "reason"),
        [(1, "empty")],
    )


@pytest.mark.parametrize(
    ("cells", "domain"),
    [
        ("<DIV>1</DIV><DIV><img src=i><A HREF=#> Up&#46;Test </A></DIV>", " Up.Test "),
        (
            '<div></div><div><a title="a > b"><b>new</b>a.test<br>seen</a></div>',
            "a.test",
        ),
        (
            "<div><div></div><div><a>inner</a></div></div><div><a></a><a>b.test</a></div>",
            "b.test",
        ),
        ("<div></div><div><a>a < b<!-- note -->c</a></div>", "a < b"),
        ("<div></div></span><div><a>left.open", "left.open"),
        (
            "<div></div><div><span><a>deeper</a></span></div><div><a>third</a></div>",
            None,
        ),
    ],
)
def test_parse_page_extracts_first_link_text_from_second_cell(cells, domain):
    assert parse_page(
        f"<UL CLASS=ResultListWrap><li class='odd ReListsWide'>{cells}"
    ) == [domain]


@pytest.mark.parametrize(
    "page",
    [
        f"<!-- {build_result_page(['a.test'])} -->",
        f"<script>'{build_result_page(['a.test'])}'</script>",
        build_result_page(["a.test"]).replace("ResultListWrap", "ResultListWrap side"),
        build_result_page(["a.test"]).replace("ReLists", "relists"),
        build_result_page(["a.test"]).replace(
            '<li class="ReLists"', '<ol><li class="ReLists"'
        ),
        "",
    ],
)
def test_parse_page_ignores_markup_that_only_resembles_a_result_list(page):
    assert parse_page(page) == []


def generate_random_html(rng, depth=0):
    """Generate result-list HTML, mostly in the expected nesting order, mixed with text and comments."""
    tags = ["ul", "li", "div", "a"]
    attributes = {
        "ul": [
            "class=ResultListWrap",
            " title='a > b' CLASS = 'ResultList&#87;rap'",
            "class",
        ],
        "li": ['class="odd ReLists"', "id=1\nclass=ReLists", 'data-class="ReLists"'],
    }
    parts = []
    for _ in range(rng.randrange(4)):
        parts.append(
            rng.choice(["", "", " a.test", "b&amp;c < d", "<br>", "<!-- <a>x</a> -->"])
        )
        if depth <= len(tags):
            tag = rng.choice([tags[depth % len(tags)]] * 20 + tags)
            start_tag = f"<{rng.choice([tag, tag.upper()])} {rng.choice(attributes.get(tag, ' '))}>"
            parts.append(f"{start_tag}{generate_random_html(rng, depth + 1)}</{tag}>")
    return "".join(parts)


def test_parse_page_matches_reference_dom_parser():
    rng = random.Random(1)
    pages = [generate_random_html(rng) for _ in range(1000)]
    lookups = [
        {"ip": n, "fetched_at": 0, "lookup_id": n, "html": p}
        for n, p in enumerate(pages)
    ]
    actual = [
        (n, row_no, domain)
        for n, page in enumerate(pages)
        for row_no, domain in enumerate(parse_page(page), start=1)
        if domain is not None
    ]
    assert len(actual) > 100 and actual == brute_force.hosted_domains(lookups)


@pytest.mark.parametrize(
    "piece", ["<a ", '<ul a="', "<!--", "<script></script", "<b></i>", "<"]
)
def test_parse_page_keeps_rows_preceding_repeated_malformed_markup(piece):
    assert parse_page(build_result_page(["a.test"]) + piece * 200_000) == ["a.test"]


def test_only_latest_page_per_ip_is_used_even_if_its_fetch_failed(spark):
    pages = [
        (1, make_timestamp("09:00"), "failed", build_result_page(["old.test"])),
        (2, make_timestamp("10:00"), "failed", None),
        (3, make_timestamp("10:00"), "tied", build_result_page(["old.test"])),
        *[
            (
                4,
                make_timestamp("10:00"),
                "tied",
                build_result_page(["a.test", "", "a.test"]),
            )
        ]
        * 2,
        (5, make_timestamp("10:00"), None, build_result_page(["nowhere.test"])),
    ]
    result_df = extract_result_rows(table(spark, "reverse_ip_pages", pages))
    assert_rows_equal(
        result_df, [("tied", 1, "a.test"), ("tied", 2, None), ("tied", 3, "a.test")]
    )


def test_list_files_are_parsed_ignoring_surrounding_whitespace(spark, tmp_path):
    (tmp_path / "allowlist.txt").write_bytes(
        " 0.0.1.0/24\r\n\n0.0.1.0/24\u3000\n# note\n".encode()
    )
    allowlist_df = Dataset(spark, str(tmp_path)).allowlist()
    assert_rows_equal(allowlist_df, [("0.0.1.0/24", "trusted", 24, 256, 511)])
    addresses_df = lists.parse_address_list(
        lists.read_lines(spark, str(tmp_path / "allowlist.txt"))
    )
    assert_rows_equal(addresses_df, [("0.0.1.0/24",), ("# note",)])


def test_allowlist_falls_back_to_stored_table_without_list_file(spark, tmp_path):
    (tmp_path / "trusted").write_text("0.0.1.0/24")
    load_allowlist(
        spark, str(tmp_path), list_file=f"{tmp_path}/trusted", output=str(tmp_path)
    )
    assert_rows_equal(
        Dataset(spark, str(tmp_path)).allowlist().select("entry"), [("0.0.1.0/24",)]
    )


def test_missing_stored_table_is_empty_but_missing_directory_raises(spark, tmp_path):
    assert Dataset(spark, str(tmp_path)).attacks().select("attack_type").isEmpty()
    with pytest.raises(FileNotFoundError):
        Dataset(spark, str(tmp_path / "mistyped"))
