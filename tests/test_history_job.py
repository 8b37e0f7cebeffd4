from __future__ import annotations

import gzip

import pytest

from starwright.plans.history import job, keyed, records
from starwright.sinks import Namespace
from tests.comparison import assert_rows, collect_tuples
from tests.samples import event, event_csv, write_lines

HEADER = ",".join(records.EXPORT_FIELDS)
QUERY_PARAMS = job.LookupParams(
    session_item=(1, 10), user_session=(7, 1), song="Morning Tide"
)
FIRST_DAY = [
    event(item_in_session=10, song="Overwritten"),
    event(item_in_session=9),
    event(item_in_session=11, artist=None),
    event(session_id=2, user_id="10"),
    event(session_id=3, user_id="junk"),
]
SECOND_DAY = [
    event(item_in_session=10, song='Say "Hi", Then Go', length=None, user_id="007")
]


@pytest.fixture
def exports(tmp_path) -> str:
    # The line with too few fields is synthetic test data.
    write_lines(
        tmp_path / "in/01.csv",
        [HEADER, *map(event_csv, FIRST_DAY), "too,short"],
        line_end="\r\n",
    )
    (tmp_path / "in/02.csv.gz").write_bytes(
        gzip.compress("\n".join([HEADER, *map(event_csv, SECOND_DAY)]).encode())
    )
    return write_lines(tmp_path / "in/03.xls", [HEADER])


def test_export_skips_headers_and_rejects_malformed_lines_and_non_csv_files(
    spark, exports, tmp_path
):
    history_df = records.export_history(spark, exports, str(tmp_path / "out"))
    assert history_df.columns == records.HISTORY_FIELDS
    assert_rows(
        history_df.select("user_id"), list(zip(["7", "7", "10", "junk", "007"]))
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/rejected/lines")).drop("load"),
        [
            ("01.csv", 7, "too,short", "not a valid record"),
            ("03.xls", None, None, "not named as a CSV file"),
        ],
    )


def test_lookups_return_latest_records_in_key_order_before_and_after_reload(
    spark, exports, database, tmp_path
):
    expected = [
        ("session_item", 1, "Alder", 'Say "Hi", Then Go', None, None, None),
        ("user_session", 1, "Alder", "Morning Tide", None, "Ona", "Birch"),
        ("user_session", 2, "Alder", 'Say "Hi", Then Go', None, "Ona", "Birch"),
        ("song_listeners", 1, None, None, None, "Ona", "Birch"),
        ("song_listeners", 2, None, None, None, "Ona", "Birch"),
    ]
    output_dir = str(tmp_path / "out")
    assert_rows(job.run(spark, exports, output_dir, QUERY_PARAMS, database), expected)

    namespace = Namespace(spark, database, f"{output_dir}/tables")
    assert collect_tuples(
        keyed.lookup_session_songs(namespace, 1).select("item_in_session")
    ) == [(9,), (10,)]
    assert collect_tuples(
        keyed.lookup_song_listeners(namespace, "Morning Tide").select("user_id")
    ) == [(7,), (10,)]
    assert job.run_lookups(
        namespace, job.LookupParams((1, 99), (99, 1), "morning tide")
    ).isEmpty()

    assert_rows(
        job.run(spark, exports, output_dir, QUERY_PARAMS, database, drop=True), expected
    )
    assert not spark.catalog.databaseExists(database)
