"""Tests for drafting SQL with a chat model and reviewing the drafts. The model, replies, URL and API key are fake."""

import io
import json
import urllib.error
from unittest import mock

import pytest

from tallybox.jobs.drafting import SqlDrafter
from tallybox.jobs.registry import Registry, publish_replies
from tallybox.operators.equations import get_latest_equations
from tallybox.operators.prompts import INSTRUCTIONS
from tallybox.operators.published import review_drafts
from tallybox.operators.replies import pair_entries_with_statements
from tallybox.sources.chat import ChatEndpoint
from tallybox.sources.stored import StoredTable
from tests.support.build import box, make_equation_rows, make_df, make_reply
from tests.support.compare import collect_dicts, collect_sorted_tuples
from tests.support.plain_files import SELECT_SUM, build_sum_script

ENDPOINT = ChatEndpoint(
    "https://chat.invalid/v1", "made-up", {"api-key": "made-up"}, first_pause_seconds=0
)


def _make_current_equations(spark, pairs):
    return get_latest_equations(
        make_df(spark, "equation_list", make_equation_rows(pairs))
    )


def _make_name_echo_model(fails_on=None):
    """Return a stub model that echoes each prompt line's aggregate name, or raises OSError if one equals ``fails_on``."""

    def model(instructions, prompt):
        names = [json.loads(line)["aggregate_name"] for line in prompt.splitlines()]
        if fails_on in names:
            raise OSError("no reply")
        return " ".join(f"SELECT * {name};" for name in names)

    return model


def test_rerun_retries_only_failed_batch(spark, tmp_path):
    equations_df = _make_current_equations(
        spark, [(f"a{n}", f"A{n}") for n in range(20)]
    )
    replies_table = StoredTable(spark, tmp_path)
    SqlDrafter(
        _make_name_echo_model(fails_on="a7"), replies_table, lanes=2, max_entries=3
    ).draft_lookups(equations_df)
    first_run_replies = collect_dicts(replies_table.read())
    (failed_reply,) = [row for row in first_run_replies if row["error"]]
    assert max(len(row["entries"]) for row in first_run_replies) == 3

    SqlDrafter(
        _make_name_echo_model(), replies_table, lanes=2, max_entries=3
    ).draft_lookups(equations_df)
    entries = collect_dicts(pair_entries_with_statements(replies_table.read()))
    assert len({(row["reply_id"], row["entry_no"]) for row in entries}) == 20 + len(
        failed_reply["entries"]
    )
    drafted_statements = sorted(
        (row["aggregate_name"], row["statement"]) for row in entries if row["statement"]
    )
    assert drafted_statements == sorted((f"a{n}", f"SELECT * a{n};") for n in range(20))


def test_script_prompts_are_split_by_category_and_include_mapping_rows(spark, tmp_path):
    equations_df = _make_current_equations(
        spark,
        [
            ("sum", "A1 + A1"),
            ("ratio", "A1 / A£2"),
            ("broken", "A1 /"),
            ("lost", "Gone1"),
        ],
    )
    mapping_df = make_df(
        spark, "box_mapping", [box("A1", mcy="k1"), box("A1", mcy=None), box("A£2")]
    )
    drafter = SqlDrafter(
        lambda instructions, prompt: instructions, StoredTable(spark, tmp_path), lanes=2
    )
    drafter.draft_scripts(equations_df, mapping_df)
    replies_by_stage = {
        row["stage"]: row for row in collect_dicts(drafter.replies.read())
    }
    assert all(
        row["reply"] == INSTRUCTIONS[stage] for stage, row in replies_by_stage.items()
    )
    assert [
        box_entry["mcy"]
        for box_entry in json.loads(replies_by_stage["final"]["prompt"])["boxes"]
    ] == [[None, "k1"]]
    assert [
        box_entry["boxc"]
        for box_entry in json.loads(replies_by_stage["medium"]["prompt"])["boxes"]
    ] == [["A1"], ["A£2"]]


def test_review_flags_missing_or_extra_predicates_and_blocks_publishing(
    spark, tmp_path
):
    boxes = [box("A1", mcy="k1 (it's)"), box("A2", mcy=None)]
    valid_sql = build_sum_script(boxes).replace(SELECT_SUM, "SELECT *")
    drafts = [
        valid_sql,
        valid_sql.replace(" OR mcy IS NULL", "").replace("z = 'x0'", "z = 'x9'"),
        "SELECT * FROM t;",
    ]
    drafts.append(valid_sql.replace(" OR mcy IS NULL", ") AND (mcy IS NULL"))
    replies_df = make_df(
        spark,
        "model_replies",
        [make_reply(1, "final", [("a", "A1 + A2")] * 5, "\n".join(drafts))],
    )
    mapping_df = make_df(spark, "box_mapping", boxes)
    assert collect_sorted_tuples(
        review_drafts(replies_df, mapping_df).drop("reply_id", "aggregate_name")
    ) == [
        (1, "OK", 0, 0, []),
        (2, "DIFFERS", 2, 1, ["mcy", "z"]),
        (3, "MALFORMED", None, None, None),
        (4, "DIFFERS", 2, 0, ["mcy"]),
        (5, "NO_STATEMENT", None, None, None),
    ]
    published_df = publish_replies(
        replies_df, Registry(spark, tmp_path), reviewed_against=mapping_df
    )
    assert collect_sorted_tuples(published_df, "entry_no") == [(1,)]


def test_publishes_simple_and_medium_drafts_intact_from_multiple_reply_tables(
    spark, tmp_path
):
    boxes = [box("A1", mcy="k1 (Funds; it's 3\")")]
    ratio_sql = "SELECT 1 AS value WHERE 'a;b' > '';"
    scripts = {
        INSTRUCTIONS["final"]: build_sum_script(boxes).replace(SELECT_SUM, "SELECT *"),
        INSTRUCTIONS["medium"]: ratio_sql,
    }
    equations_df = _make_current_equations(spark, [("sum", "A1"), ("ratio", "A1 / A1")])
    registry = Registry(spark, tmp_path / "registry")
    for dir_name in ("first", "second"):
        drafter = SqlDrafter(
            lambda instructions, _: scripts[instructions],
            StoredTable(spark, tmp_path / dir_name),
            lanes=1,
        )
        drafter.draft_scripts(equations_df, make_df(spark, "box_mapping", boxes))
        published_df = publish_replies(drafter.replies.read(), registry)
        assert collect_sorted_tuples(published_df, "aggregate_name", "sql_query") == [
            ("ratio", ratio_sql),
            ("sum", build_sum_script(boxes)),
        ]
    assert publish_replies(drafter.replies.read(), registry).isEmpty()


def test_interrupted_run_preserves_replies_from_completed_rounds(spark, tmp_path):
    def failing_model(instructions, prompt):
        if list(tmp_path.glob("manifests/*.json")):
            raise RuntimeError("stopped by the test")
        return "SELECT 1;" * len(prompt.splitlines())

    equations_df = _make_current_equations(
        spark, [(f"a{n}", f"A{n}") for n in range(20)]
    )
    replies_table = StoredTable(spark, tmp_path)
    with pytest.raises(Exception, match="stopped by the test"):
        SqlDrafter(
            failing_model, replies_table, lanes=2, entries_per_round=10
        ).draft_lookups(equations_df)
    assert 0 < pair_entries_with_statements(replies_table.read()).count() < 20
    SqlDrafter(_make_name_echo_model(), replies_table, lanes=2).draft_lookups(
        equations_df
    )
    assert collect_sorted_tuples(
        pair_entries_with_statements(replies_table.read()), "aggregate_name"
    ) == collect_sorted_tuples(equations_df, "aggregate_name")


def test_assigns_unique_reply_ids_without_reading_previous_rounds(spark, tmp_path):
    equations_df = _make_current_equations(
        spark, [(f"a{n}", f"A{n}") for n in range(20)]
    )
    replies_table = StoredTable(spark, tmp_path)
    with mock.patch.object(replies_table, "read", wraps=replies_table.read) as read_spy:
        SqlDrafter(
            _make_name_echo_model(),
            replies_table,
            lanes=2,
            max_entries=1,
            entries_per_round=5,
        ).draft_lookups(equations_df)
    assert (replies_table.version, read_spy.call_count) == (4, 0)
    assert len(set(collect_sorted_tuples(replies_table.read(), "reply_id"))) == 20
    assert (
        max(
            len(list(part_dir.glob("*.parquet")))
            for part_dir in tmp_path.glob("data/*")
        )
        <= 2
    )


def _make_http_error(status_code):
    return urllib.error.HTTPError(ENDPOINT.url, status_code, "made up", {}, None)


def test_endpoint_retries_on_rate_limit_and_timeout():
    completion = io.StringIO(
        json.dumps({"choices": [{"message": {"content": "SELECT 1;"}}]})
    )
    with mock.patch(
        "urllib.request.urlopen",
        side_effect=[_make_http_error(429), TimeoutError(), completion],
    ) as mock_urlopen:
        assert ENDPOINT("be brief", "a question") == "SELECT 1;"
    request = mock_urlopen.call_args.args[0]
    assert request.get_header("Api-key") == "made-up"
    assert [message["content"] for message in json.loads(request.data)["messages"]] == [
        "be brief",
        "a question",
    ]


def test_endpoint_does_not_retry_auth_error_and_omits_api_key_from_repr():
    with mock.patch(
        "urllib.request.urlopen", side_effect=_make_http_error(401)
    ) as mock_urlopen, pytest.raises(OSError, match="401"):
        ENDPOINT("be brief", "a question")
    assert mock_urlopen.call_count == 1
    assert "api-key" not in repr(ENDPOINT)
