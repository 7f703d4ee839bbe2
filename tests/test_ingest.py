"""Tests for file ingestion. All input lines, including the corrupt ones, are synthetic."""

from datetime import date, datetime

from georec.jobs import ingest
from georec.sources import schemas
from georec.sources.deliveries import infer_file_schemas, split_into_batches
from tests.support import assert_same_rows, rows_of, table

TRIP_LINE_TEMPLATE = '60,"{start}","2024-04-01 00:10:00.5",{station},"A, ""B""",1.5,2.5,2,NULL,1,2,7,Customer,,0'


def delivery(spark, first_id=1, **lines_by_file):
    lines = [
        (name, *line)
        for name, file_lines in lines_by_file.items()
        for line in enumerate(file_lines, start=1)
    ]
    rows = [(line_id, *line) for line_id, line in enumerate(lines, start=first_id)]
    return table(spark, schemas.DELIVERED_LINES, rows)


def rejected(spark, table_dir):
    return sorted(rows_of(ingest.rejected_lines(spark, str(table_dir)).drop("line_id")))


def test_load_trips_is_idempotent_partitions_by_date_and_flags_malformed_rows(
    spark, tmp_path
):
    valid_line = TRIP_LINE_TEMPLATE.format(start="2024-03-31 23:59:00", station=1)
    invalid_date_line = TRIP_LINE_TEMPLATE.format(
        start="2024-02-30 10:00:00", station="NULL"
    )
    first_file = [
        "header",
        valid_line,
        "  ",
        invalid_date_line,
        valid_line + ",surplus",
        '5,"2024',
    ]
    ingest.load_trips(delivery(spark, a=first_file), str(tmp_path))
    loaded = ingest.load_trips(
        delivery(spark, a=first_file, b=["header", valid_line]), str(tmp_path)
    )

    start = datetime(2024, 3, 31, 23, 59)
    name = 'A, "B"'
    assert_same_rows(
        loaded.select(
            "line_id",
            "start_time",
            "start_station_name",
            "end_station_name",
            "is_malformed",
        ),
        [
            (2, start, name, None, False),
            (4, None, name, None, True),
            (5, start, name, None, True),
            (6, None, None, None, True),
            (8, start, name, None, False),
        ],
    )
    assert rejected(spark, tmp_path) == [
        ("a", line_no, first_file[line_no - 1]) for line_no in (4, 5, 6)
    ]
    assert list(tmp_path.glob("rows/*/start_date=2024-03-31"))


def test_null_token_is_literal_in_place_names_and_null_in_numeric_columns(
    spark, tmp_path
):
    lines = ["1,NULL,2,,,,,,,,NULL,,1e1, -.5 ,", "1, x ,2,,,,,,,,3000000000,,200,0,"]
    loaded = ingest.load_places(delivery(spark, a=lines), str(tmp_path))
    assert_same_rows(
        loaded.select(
            "place_name", "seats_count", "longitude", "latitude", "is_malformed"
        ),
        [("NULL", None, 10.0, -0.5, False), (" x ", None, 200.0, 0.0, True)],
    )


def test_merge_ratings_is_order_independent(spark, tmp_path):
    existing_rows = [
        (1, 1, 3.0, 100),
        (1, 2, 3.0, 100),
        (1, 3, 3.0, 100),
        (1, 4, 5.0, None),
    ]
    history = table(spark, schemas.MOVIE_RATINGS, existing_rows)
    invalid_lines = [
        "1,5,4.25,1",
        "1,5,5.5,1",
        "1,5,,1",
        "x,5,4,1",
        "1,5,4,1,",
        "1,5,4,2024-01-01",
    ]
    batch_a = delivery(
        spark, a=["header", "1,1,5,99", '1, 2 ,"3.5",100', *invalid_lines]
    )
    batch_b = delivery(
        spark, 20, b=["header", "1,3,0.5,101", "1,4,2,1", "1,2,1,100", ""]
    )
    expected = [
        (1, 1, 3.0, 100, "unchanged"),
        (1, 2, 3.5, 100, "updated"),
        (1, 3, 0.5, 101, "updated"),
        (1, 4, 2.0, 1, "inserted"),
    ]
    for name, batches in {
        "forward": [batch_a, batch_b],
        "backward": [batch_b, batch_a, batch_b],
    }.items():
        for batch in batches:
            merged = ingest.merge_ratings(history, batch, str(tmp_path / name))
        assert_same_rows(merged, expected)
        assert [
            line for _, _, line in rejected(spark, tmp_path / name)
        ] == invalid_lines


def test_merge_movies_upserts_last_valid_line_per_movie(spark, tmp_path):
    catalog = table(spark, schemas.MOVIES, [(1, "One", None), (2, "Two", "Drama")])
    lines = ["header", "1,Uno,War", "1,One,", "2,Two,", "2,,Drama", "x,y,z"]
    lines += [' 3 ,"Three, ""3""",NULL']
    expected = [(1, "One", None, "unchanged"), (2, "Two", None, "updated")]
    expected += [(3, 'Three, "3"', "NULL", "inserted")]
    for _ in range(2):
        merged = ingest.merge_movies(catalog, delivery(spark, a=lines), str(tmp_path))
        assert_same_rows(merged, expected)


def test_late_arriving_trips_update_daily_counts_idempotently(spark, tmp_path):
    existing_trip = {"start_station_id": 1, "start_time": datetime(2024, 3, 31, 8)}
    history = table(spark, schemas.TRIPS, [existing_trip])
    late_line = TRIP_LINE_TEMPLATE.format(start="2024-03-31 23:59:00", station=1)
    null_station_line = TRIP_LINE_TEMPLATE.format(
        start="2024-03-31 23:59:00", station="\\N"
    )
    lines = delivery(
        spark,
        a=["header", late_line, late_line, null_station_line, late_line + ",surplus"],
    )
    for _ in range(2):
        counts = ingest.refresh_station_days(history, lines, str(tmp_path))
        assert_same_rows(
            counts, [(1, date(2024, 3, 31), 3, 0), (2, date(2024, 4, 1), 0, 3)]
        )


def test_schema_is_inferred_per_file(spark):
    wide_file = ['n,"x,y",z,w', " 1,1,4.0", "-2,2147483648,1,,9"]
    lines = delivery(spark, a=wide_file, b=["n", "1", "one"])
    expected = [
        ("a", 1, "n", "int", 2),
        ("a", 2, "x,y", "bigint", 2),
        ("a", 3, "z", "double", 2),
        ("a", 4, "w", "string", 0),
        ("b", 1, "n", "string", 2),
    ]
    assert_same_rows(infer_file_schemas(lines), expected)


def test_files_are_not_split_across_batches(spark):
    batches = split_into_batches(
        delivery(spark, a=["1"] * 20, b=["2"], c=["3", "3"]), 2
    )
    names = [
        "".join(sorted(row.file_name for row in batch.collect())) for batch in batches
    ]
    assert names == ["a" * 20, "bcc"]


def test_same_file_name_in_two_directories_loads_each_exactly_once(spark, tmp_path):
    table_dir = str(tmp_path / "table")
    landing_dir = tmp_path / "in box"
    for month in ("2024-04", "2024-05"):
        (landing_dir / month).mkdir(parents=True)
        line = TRIP_LINE_TEMPLATE.format(start=f"{month}-01 00:00:00", station=1)
        (landing_dir / month / "trips.csv").write_text(f"header\n{line}\n")
        new_lines = ingest.read_new_lines(spark, f"{landing_dir}/*", table_dir)
        assert {row.file_name.split("/")[-2] for row in new_lines.collect()} == {month}
        ingest.load_trips(new_lines, table_dir)

    rerun_lines = ingest.read_new_lines(spark, str(landing_dir / "2024-04"), table_dir)
    assert rerun_lines.collect() == []
    loaded = ingest.load_trips(rerun_lines, table_dir).select("start_date")
    assert_same_rows(loaded, [(date(2024, 4, 1),), (date(2024, 5, 1),)])
