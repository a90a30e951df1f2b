"""Tests for splitting and ingesting documents too large for one task. Invalid inputs are corrupted deliberately."""

import gzip
import json
import tracemalloc
from hashlib import sha256
from itertools import batched, chain, repeat
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st

from playtrace.operators.heartbeats import describe_documents, flatten_heartbeats
from playtrace.plans.ingest import land_session_documents
from playtrace.sources.documents import read_document_files
from playtrace.sources.folders import list_files
from playtrace.sources.splitting import split_document
from playtrace.sources.tables import BatchLog
from tests.rows import (
    START,
    timestamp_at,
    to_multiset,
    beat,
    make_document_json,
    stopping_at,
)

SIZE_LIMIT = 8000
EDGE_CASE_STRINGS = st.text(' "\\{}[],:é\n', max_size=6) | st.just("heartbeats")
JSON_VALUES = st.recursive(
    st.none() | EDGE_CASE_STRINGS,
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(EDGE_CASE_STRINGS, inner),
    max_leaves=4,
)


def split_and_parse(text, block_bytes):
    parts = list(split_document(map(bytes, batched(text, block_bytes)), len(text) - 1))
    assert [(part.part, part.is_last) for part in parts] == [
        (n, n == len(parts) - 1) for n in range(len(parts))
    ]
    return (
        None
        if parts[-1].is_too_large
        else [try_parse_json(part.text) for part in parts]
    )


def try_parse_json(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


@settings(deadline=None, database=None, max_examples=200)
@given(
    JSON_VALUES,
    st.lists(JSON_VALUES, max_size=8),
    JSON_VALUES,
    st.sampled_from([None, 1]),
    st.integers(12, 60),
)
def test_split_emits_each_element_once_regardless_of_block_boundaries(
    before, elements, after, indent, block_bytes
):
    heartbeats = [
        *elements,
        *({"n": "x" * (n % 7)} for n in range(20 + len(json.dumps(before)))),
        *elements,
    ]
    document = {
        "before": before,
        "heartbeats": heartbeats,
        "after": after,
        "decoy": [{}] * 30,
    }
    text = json.dumps(document, indent=indent, ensure_ascii=False).encode()
    parts = split_and_parse(text, block_bytes)
    assert len(parts) > 1 and all(part["before"] == before for part in parts)
    reassembled = parts[-1] | {
        "heartbeats": [element for part in parts for element in part["heartbeats"]]
    }
    assert reassembled == document | {"sha256": sha256(text).hexdigest()}


def test_corruption_at_any_offset_produces_invalid_part():
    valid_json = json.dumps(
        {"id": "a", "heartbeats": [{"n": [n], "s": '"},{'} for n in range(5)], "end": 1}
    ).encode()
    for offset in range(len(valid_json)):
        insertion_variants = (
            valid_json[:offset] + bytes([byte]) + valid_json[offset:]
            for byte in b',"\\{}[]x'
        )
        for text in (
            valid_json[: offset + 1],
            valid_json[:offset] + valid_json[offset + 1 :],
            *insertion_variants,
        ):
            parts = split_and_parse(text, 17)
            assert parts is None or (None in parts) == (try_parse_json(text) is None)


def test_split_memory_usage_is_bounded():
    for payload, is_too_large in [
        (b'{"playerId": "0123456789"},', False),
        (b"not JSON at all, ", True),
    ]:
        blocks = chain([b'{"heartbeats": ['], repeat(payload * 1000, 1000), [b"{}]}"])
        tracemalloc.start()
        too_large_flags = [
            part.is_too_large for part in split_document(blocks, 100_000)
        ]
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert too_large_flags[-1] == is_too_large and peak_bytes < 2_000_000


def test_large_envelope_at_most_doubles_output_size():
    text = json.dumps(
        {"notes": "x" * 2000, "heartbeats": [{"n": n} for n in range(2000)]}
    ).encode()
    parts = list(split_document(map(bytes, batched(text, 100)), SIZE_LIMIT))
    assert not parts[-1].is_too_large and sum(
        len(part.text) for part in parts
    ) < 2 * len(text)


def beats_of(session, count=100):
    return [beat("t", 30 * (i // 50), session=session) for i in range(count)]


def drop_arrival_column(heartbeats):
    return to_multiset(tuple(row.values())[:-1] for row in heartbeats)


def test_large_document_ingestion_is_atomic_and_idempotent(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def land_documents(**texts):
        for name, text in texts.items():
            (landing_dir / f"{name}.json").write_text(text)
        land_session_documents(
            warehouse, str(landing_dir), now=START, largest=SIZE_LIMIT
        )

    texts = {
        session: make_document_json(session, beats_of(session)) for session in "abc"
    }
    id_last_json = json.dumps(dict(reversed(json.loads(texts["b"]).items())))
    with stopping_at(
        BatchLog, "append", lambda log, _: log.spec.name == "event_session"
    ):
        land_documents(
            a=texts["a"],
            copy=texts["a"],
            b=id_last_json,
            spoilt=texts["c"].replace("0.0", "?", 1),
            junk="x" * 9000,
        )
    land_documents()
    # The conflicting version differs only in its first heartbeat, which is outside the part that holds the key.
    land_documents(
        again=texts["a"],
        other=texts["a"].replace("0.0", "1.0", 1),
        cut=texts["c"][:-9],
        c=texts["c"],
    )

    landed_df = warehouse.read("event_session")
    rejected_rows = warehouse.read("rejected_documents").collect()
    assert to_multiset(flatten_heartbeats(landed_df)) == drop_arrival_column(
        chain.from_iterable(map(beats_of, "abc"))
    )
    part_sizes = dict(
        rows := landed_df.selectExpr(
            "session_id", "octet_length(raw_response)"
        ).collect()
    )
    assert (
        len(part_sizes) == len(rows)
        and set("abc") < part_sizes.keys()
        and max(part_sizes.values()) < SIZE_LIMIT
    )
    assert set(
        to_multiset(
            describe_documents(landed_df)
            .filter("session_id = 'b'")
            .drop("heartbeat_count")
        )
    ) == {("b", START, timestamp_at(1800))}
    expected_rejections = [
        ("spoilt", "malformed"),
        ("cut", "malformed"),
        ("junk", "too_large"),
        ("other", "conflicting_id"),
    ]
    assert to_multiset(
        (Path(row.file_path).stem, row.reason) for row in rejected_rows
    ) == to_multiset(expected_rejections)


def test_parts_stay_small_with_high_size_limit(spark, tmp_path):
    (tmp_path / "a.json").write_text(make_document_json("a", beats_of("a", 20_000)))
    parts_df = read_document_files(list_files(spark, str(tmp_path)), largest=2 << 20)
    assert parts_df.selectExpr("max(octet_length(raw_response))").first()[0] < 20_000


def test_only_oversized_lines_are_split_in_compressed_file(warehouse, tmp_path):
    heartbeats_by_session = {
        "a": beats_of("a", 1),
        "b": beats_of("b"),
        "c": beats_of("c", 9),
    }
    lines = {
        session: make_document_json(session, rows).replace("\n", "")
        for session, rows in heartbeats_by_session.items()
    }
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/day.json.gz").write_bytes(
        gzip.compress("\r\n \n".join(lines.values()).encode())
    )
    land_session_documents(
        warehouse,
        str(tmp_path / "landing"),
        json_lines=True,
        now=START,
        largest=SIZE_LIMIT,
    )
    landed_df = warehouse.read("event_session")
    assert to_multiset(flatten_heartbeats(landed_df)) == drop_arrival_column(
        chain.from_iterable(heartbeats_by_session.values())
    )
    assert to_multiset(landed_df.filter("session_id NOT LIKE 'b%'")) == to_multiset(
        (key, lines[key], START) for key in "ac"
    )
    assert landed_df.count() > 10 and warehouse.read("rejected_documents").isEmpty()
