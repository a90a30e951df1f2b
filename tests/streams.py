"""Streaming test helpers for input generation, failure injection and result checks."""

from itertools import batched
from math import ceil
from random import Random

from playtrace.sources.files import Location
from tests.rows import to_multiset, beat, append_log_file, connect_duckdb, stopping_at


def generate_three_team_feed():
    """Generate a two-hour, three-team feed in arrival order, with delays within and beyond the lateness limit."""
    rng = Random(9)
    rows = [beat("a", None), beat("a", 9000, delay=-8000)]
    for second in range(0, 7200, 60):
        for team in "aabbc":
            x = (
                0
                if team == "a"
                else rng.choice([0, 0, 40, 90] if team == "b" else [0, 99, 99, 99])
            )
            rows.append(beat(team, second, x, delay=rng.choice([0, 1, 300, 600, 601])))
    return sorted(rows, key=lambda row: row["received_at"])


def append_log_in_batches(logs_dir, log_name, rows, parts=3):
    for batch in batched(rows, ceil(len(rows) / parts)):
        append_log_file(logs_dir, log_name, batch)


def fail_second_batch(start_query, table):
    """Run the query and fail its second micro-batch just before it commits to the table."""

    def is_second_batch_commit(_, target):
        return (
            f"/{table}/" in target.path
            and "/_applied/" in target.path
            and target.path.endswith("00000001")
        )

    with stopping_at(Location, "move_to", is_second_batch_commit):
        start_query().awaitTermination()


def run_with_failure_and_restart(start_query, table):
    fail_second_batch(start_query, table)
    start_query().awaitTermination()


def assert_matches(actual_df, logs_dir, reference_sql):
    expected = connect_duckdb(logs_dir).sql(reference_sql).to_arrow_table()
    assert expected.num_rows > 0
    assert to_multiset(actual_df.select(*expected.column_names)) == to_multiset(
        expected
    )
