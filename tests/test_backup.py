"""Tests for session backup and restore. The IDs and malformed documents are synthetic."""

from pathlib import Path

import pytest

from playtrace import schemas
from playtrace.plans.backup import restore_session_files, save_session_files
from playtrace.sources.folders import write_file
from tests.rows import START, timestamp_at, to_multiset, failing_inside_write, create_df

VALID_DOCUMENT = '{\r\n "endTime": "2025-03-01T10:20:30.5-05:00", "note": "é𝔘"\n}\n'
FILE_NAME_CASES = {
    "plain-1": (VALID_DOCUMENT, "plain-1_2025-03-01T10-20-30.5-05-00.json"),
    "a_b.c/../+ *~%é": (
        VALID_DOCUMENT,
        "a%5Fb%2Ec%2F%2E%2E%2F%2B%20%2A%7E%25%C3%A9_2025-03-01T10-20-30.5-05-00.json",
    ),
    "": ("", "_2025-06-01T12-00-00.json"),
    "cut": (VALID_DOCUMENT[:-3], "cut_2025-06-01T12-00-00.json"),
    "old": (
        '\ufeff{"end_time": "2025-03-01T10:20:30"}\x00',
        "old_2025-06-01T12-00-00.json",
    ),
    "x"
    * 215: (
        '{"endTime": "2025-02-30T00:00:00"}',
        "x" * 215 + "_2025-06-01T12-00-00.json",
    ),
}


def snapshot_files(directory):
    return {
        path.name: (path.read_bytes(), path.stat().st_mtime_ns)
        for path in Path(directory).rglob("*.*")
    }


@pytest.fixture
def documents(spark):
    rows = [
        (session, text, timestamp_at(0.999))
        for session, (text, _) in FILE_NAME_CASES.items()
    ]
    return create_df(
        spark,
        schemas.DOCUMENTS,
        [*rows, ("x" * 216, "{}", START), ("no text", None, START)],
    )


def test_ids_and_content_round_trip_with_and_without_colons_in_file_names(
    warehouse, documents, tmp_path
):
    backup_dir = str(tmp_path / "backup")
    rejected_df = save_session_files(documents, backup_dir)
    assert to_multiset(rejected_df.drop("file_name")) == to_multiset(
        [("x" * 216, "name_too_long"), ("no text", "null_value")]
    )
    assert {
        name: text.decode() for name, (text, _) in snapshot_files(backup_dir).items()
    } == {n: t for t, n in FILE_NAME_CASES.values()}

    backup_file = tmp_path / "backup/2025-06-01/cut_2025-06-01T12-00-00.json"
    backup_file.rename(tmp_path / "backup/cut_2025-06-01T12:00:00.json")
    snapshot = snapshot_files(backup_dir)
    save_session_files(documents, backup_dir)
    with failing_inside_write("event_session"):
        restore_session_files(warehouse, backup_dir)
    for second in (1, 2):
        assert restore_session_files(
            warehouse, backup_dir, timestamp_at(second)
        ).isEmpty()
    assert to_multiset(warehouse.read("event_session")) == to_multiset(
        (session, text, timestamp_at(1))
        for session, (text, _) in FILE_NAME_CASES.items()
    )
    assert snapshot_files(backup_dir) == snapshot


def test_conflicting_content_does_not_overwrite_existing_backup(spark, tmp_path):
    def save(text):
        return save_session_files(
            create_df(spark, schemas.DOCUMENTS, [("a", text, START)]), str(tmp_path)
        )

    assert save("first").isEmpty()
    assert save("other").first().reason == "conflicting_file"
    assert [text for text, _ in snapshot_files(tmp_path).values()] == [b"first"]


def test_restore_deduplicates_files_by_session(warehouse, tmp_path):
    def restore(**files):
        for name, text in files.items():
            (tmp_path / f"backup/{name}").write_text(text)
        return to_multiset(
            restore_session_files(warehouse, str(tmp_path / "backup")).select(
                "file_name", "status"
            )
        )

    (tmp_path / "backup").mkdir()
    files = {
        "a_1:0.json": "same",
        "a_1-0.json": "same",
        "b_1.json": "early",
        "b_2.json": "late",
        "notes.txt": "",
    }
    rejected = [
        ("b_1.json", "conflicting_id"),
        ("nameless.json", "unreadable_name"),
        ("%_1.json", "unreadable_name"),
    ]
    assert restore(**files, **{"nameless.json": "", "%_1.json": ""}) == to_multiset(
        rejected
    )
    assert restore(**{"a_2.json": "other", "b_3.json": "late"}) == to_multiset(
        [*rejected, ("a_2.json", "conflicting_id")]
    )
    assert to_multiset(
        warehouse.read("event_session").drop("created_at")
    ) == to_multiset([("a", "same"), ("b", "late")])


def test_partial_write_leaves_no_json_file(tmp_path):
    def generate_failing_chunks():
        yield b"{"
        raise OSError("failed on purpose")

    with pytest.raises(OSError, match="on purpose"):
        write_file(f"file:{tmp_path}/a_1.json", generate_failing_chunks())
    assert not list(tmp_path.glob("*.json"))
