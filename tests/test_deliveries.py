"""Tests for reading CSV deliveries. All extracts, including the malformed ones, are synthetic."""

import csv
import io
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from hearthline.audits import deliveries
from hearthline.functions.parsing import MISSING_TOKENS
from hearthline.schema import SOLD
from hearthline.sources.archive import unpack_files, unpack_lines
from hearthline.sources.delivery import (
    DeliveryError,
    FeedConfig,
    list_files,
    read_lines,
)
from hearthline.sources.extracts import (
    KNOWN_COLUMNS,
    ExtractFiles,
    load_records,
    map_headers_to_columns,
)
from tests.support import (
    NAN,
    column,
    make_df,
    recorded_plans,
    records,
    report,
    rows,
    sales,
    settings,
)

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def delivery(tmp_path):
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir()

    def write_files(files, encoding="utf-8"):
        for name, text in files.items():
            (delivery_dir / name).write_bytes(text.encode(encoding))
        return str(delivery_dir)

    return write_files


def test_files_are_selected_by_name(spark, delivery):
    expected = {
        "Sold202401.csv": ("sold", "selected"),
        "Listing 2024+01 100%.csv": ("listings", "selected"),
        "Sold202401_FILLED.csv": ("sold", "skipped"),
        "Sold202402_unfilled.csv": ("sold", "skipped"),
        "Sold202401.csv.bak": (None, "ignored"),
        "sold202401.csv": (None, "ignored"),
        "WestSold202401.csv": (None, "ignored"),
    }
    delivery_dir = delivery(dict.fromkeys(expected, "A\n"))
    assert {
        name: (dataset, status)
        for name, dataset, status in rows(list_files(spark, delivery_dir))
    } == expected
    prefixed_df = list_files(
        spark, delivery_dir, FeedConfig(name_prefix="West")
    ).filter("status = 'selected'")
    assert rows(prefixed_df, "file_name") == [("WestSold202401.csv",)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_file_split_across_partitions_matches_csv_module(spark, delivery, line_end):
    rng = random.Random(8)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\n\n",
        "\r\n",
        "\\",
        " ",
        "#",
        "é",
        "\t",
        "\x00",
        "NA",
        "x" * 150,
        "y\n" * 120,
    ]
    input_records = [
        [
            "".join(rng.choices(tokens, k=rng.randrange(4)))
            for _ in range(rng.choice([2, 3, 3]))
        ]
        for _ in range(300)
    ]
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    for record in [["A", "B", "C"], *input_records]:
        writer.writerow(record)
        buffer.write(line_end * (rng.random() < 0.1))
    delivery_dir = delivery({"Sold1.csv": buffer.getvalue().removesuffix(line_end)})

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        extracts = ExtractFiles(read_lines(spark, delivery_dir))
    actual = rows(extracts.records(extracts.columns).drop("file_name"))
    assert sorted(actual) == [
        (
            line_no,
            *(
                None if field in MISSING_TOKENS else field
                for field in [*record, ""][:3]
            ),
        )
        for line_no, record in enumerate(input_records, start=1)
    ]


def test_quotes_in_unquoted_fields_do_not_drop_records(spark, delivery):
    remarks = ['12" tile', *(f"plain {i}" for i in range(8)), '60" TV']
    files = {
        "Sold1.csv": "\n".join(["PublicRemarks", *remarks]),
        "Sold2.csv": 'PublicRemarks\n36" doors\n',
    }
    loaded_df = load_records(ExtractFiles(read_lines(spark, delivery(files))))
    assert column(loaded_df, "public_remarks") == [*remarks, '36" doors']


def test_unescaped_quotes_across_partitions_match_csv_module_without_shuffling_text(
    spark, delivery
):
    rng = random.Random(3)

    def make_random_field():
        text = "".join(
            rng.choices(
                ['"', '"', "x", "x" * 40, " ", ",", "\n", "y\n" * 90],
                k=rng.randrange(1, 4),
            )
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if text[0] == '"' or "," in text or "\n" in text
            else text
        )

    text = "\n".join(
        ["A,B", *(f"{make_random_field()},{make_random_field()}" for _ in range(300))]
    )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "300",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, small_partition_conf), recorded_plans() as plans:
        lines_df = read_lines(spark, delivery({"Sold1.csv": text}))
    assert all(
        "Exchange" not in plan and "Window" not in plan
        for plan in plans
        if "FileScan text" in plan
    )
    actual = sorted(
        rows(ExtractFiles(lines_df).records({"a": "A", "b": "B"}), "line_no", "a", "b")
    )
    assert [list(record[1:]) for record in actual] == list(
        csv.reader(io.StringIO(text))
    )[1:]


def test_line_filter_evaluates_file_name_once(spark, delivery):
    excluded_files = dict.fromkeys(
        ["Sold1_filled.csv", "Listing1.csv", "notes.txt"], "La Cañada\n"
    )
    delivery_dir = delivery(
        {"Sold+1.csv": "A\n", "Sold 2%.csv": "B\n", **excluded_files},
        encoding="latin-1",
    )
    with recorded_plans() as plans:
        lines_df = read_lines(spark, delivery_dir, dataset=SOLD)
    assert sorted(rows(lines_df)) == [("Sold 2%.csv", 0, "B"), ("Sold+1.csv", 0, "A")]
    plan_nodes = next(plan for plan in plans if "FileScan text" in plan).splitlines()
    project_node, filter_node = (
        next(node for node in plan_nodes if f"+- {kind} " in node)
        for kind in ("Project", "Filter")
    )
    assert (
        filter_node.count("regexp_replace") == project_node.count("regexp_replace") > 0
    )


@pytest.mark.parametrize("further_fields", [0, 50])
def test_wide_record_codegen_stays_within_jit_method_size_limit(spark, further_fields):
    headers = [*KNOWN_COLUMNS.values(), *(f"Further{i}" for i in range(further_fields))]
    values = tuple(str(i) for i in range(len(headers)))
    lines = [
        ("Sold1.csv", line_no, ",".join(fields))
        for line_no, fields in enumerate([headers, values])
    ]
    with settings(spark, {"spark.sql.codegen.hugeMethodLimit": "65535"}):
        extracts = ExtractFiles(make_df(spark, LINE_SCHEMA, lines))
        parsed_df = extracts.records(extracts.columns)
        assert rows(parsed_df) == [("Sold1.csv", 1, *values)]
        stages = parsed_df._jdf.queryExecution().debug().codegenToSeq()
    max_method_bytes = max(
        stages.apply(index)._3().maxMethodCodeSize() for index in range(stages.size())
    )
    assert 0 < max_method_bytes <= MAX_COMPILED_METHOD_BYTES


def test_records_keep_file_name_and_line_number_when_no_fields_are_selected(spark):
    extracts = ExtractFiles(
        make_df(spark, LINE_SCHEMA, [("Sold1.csv", 0, "A"), ("Sold1.csv", 1, "1")])
    )
    assert rows(extracts.records({})) == [("Sold1.csv", 1)]


def test_unterminated_quoted_field_raises(spark, delivery):
    with pytest.raises(DeliveryError, match="Sold2.csv ends inside a quoted field"):
        read_lines(
            spark, delivery({"Sold1.csv": "A\n1\n", "Sold2.csv": 'A\n"cut off\n'})
        )


def test_wrong_encoding_raises_instead_of_corrupting_text(spark, delivery):
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="MALFORMED_CHARACTER_CODING"
    ):
        read_lines(
            spark, delivery({"Sold1.csv": "City\nLa Cañada\n"}, encoding="latin-1")
        ).collect()


def test_unknown_headers_do_not_collide_with_known_columns():
    headers = ["CITY", "City", "HOAFee", "Hoa Fee", "SourceFile", "", "a`b.c"]
    columns = [
        "city_2",
        "city",
        "hoa_fee",
        "hoa_fee_2",
        "source_file_2",
        "unnamed",
        "a_b_c",
    ]
    assert map_headers_to_columns(headers) == dict(zip(columns, headers))


def test_lines_unpacked_in_chunks_round_trip(spark, tmp_path):
    lines = [
        ("Sold 1.csv", line_no, f'{line_no},"two\nlines"') for line_no in range(25)
    ] + [("Listing1.csv", 0, "A")]
    output_dir = tmp_path / "with space"
    unpack_lines(
        make_df(spark, LINE_SCHEMA, lines).repartition(3),
        str(output_dir),
        lines_per_piece=10,
    )
    assert len(list(output_dir.iterdir())) == 4
    assert sorted(rows(read_lines(spark, str(output_dir)))) == sorted(lines)
    assert list_files(spark, str(output_dir)).count() == 2


def test_unpack_lines_orders_duplicate_line_numbers_by_tiebreaker(spark, tmp_path):
    lines = [
        ("Sold1.csv", position // 4 * 4, str(position), position)
        for position in reversed(range(25))
    ]
    lines_df = make_df(spark, f"{LINE_SCHEMA}, place int", lines).repartition(3)
    unpack_lines(lines_df, str(tmp_path), lines_per_piece=10, then_by=["place"])
    assert sorted(rows(read_lines(spark, str(tmp_path)))) == [
        ("Sold1.csv", position, str(position)) for position in range(25)
    ]


def test_unsafe_file_names_stay_in_output_dir_and_round_trip(spark, tmp_path):
    names = [
        "../Sold1.csv",
        "old/notes.txt",
        "Sold 12:30*é.csv",
        "_Sold.csv",
        "..",
        "escaped-a",
        "a.piece000001",
    ]
    output_dir = tmp_path / "delivery"
    unpack_files(
        make_df(
            spark,
            "file_name string, file_bytes binary",
            [(name, b"A") for name in names],
        ),
        str(output_dir),
    )
    assert list(tmp_path.iterdir()) == [output_dir]
    assert sorted(column(list_files(spark, str(output_dir)), "file_name")) == sorted(
        names
    )
    assert rows(read_lines(spark, str(output_dir))) == [("Sold 12:30*é.csv", 0, "A")]


def test_load_records_returns_standard_schema_in_file_and_line_order(spark, delivery):
    files = {
        "Sold2.csv": "PoolYN,ClosePrice\nY,3\n",
        "Sold1.csv": "ClosePrice\n1\n2.0\n",
    }
    loaded_df = load_records(ExtractFiles(read_lines(spark, delivery(files))))
    assert loaded_df.dtypes == [*records(spark, []).dtypes, ("pool_yn", "string")]
    assert column(loaded_df, "close_price") == [1, 2, 3]


def test_duplicate_key_audit_distinguishes_duplicates_from_corrections(spark):
    duplicates = [
        {"tax_year": NAN, "latitude": 0.0},
        {"tax_year": None, "latitude": -0.0, "source_file": "Later.csv"},
    ]
    corrections = [
        {"city": "Ashby", "builder_name": None},
        {"city": None, "builder_name": "Ashby"},
        {"city": "ashby"},
    ]
    groups = {1: duplicates, 2: corrections, 3: [{}], None: [{}, {}]}
    df = records(
        spark,
        [
            {"listing_key": key, **override}
            for key, overrides in groups.items()
            for override in overrides
        ],
    )
    audit = rows(
        deliveries.find_duplicate_keys(df),
        "listing_key",
        "file_count",
        "version_count",
        "last_file",
    )
    assert sorted(audit) == [(1, 2, 1, "Later.csv"), (2, 1, 3, "Sold202403_00.csv")]


def test_reporting_lag_accumulates_late_arriving_records(spark):
    files = [
        "Sold202402.csv",
        "Sold202403.csv",
        "Sold202403.csv",
        "Sold202501.csv",
        "undated.csv",
    ]
    lag_df = deliveries.compute_reporting_lag(
        sales(spark, [{"source_file": name} for name in files])
    )
    assert sorted(rows(lag_df)) == [("2024-03", 0, 3, 0.75), ("2024-03", 10, 1, 1.0)]


def test_header_profile_infers_narrowest_type(spark):
    files = {
        "Sold1.csv": ["A,B,C,D,A", "1, 2 ,x,NA,text", "-3,2.5,4"],
        "Sold2.csv": ["B"],
    }
    lines = [
        (name, line_no, text)
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines)
    ]
    assert sorted(
        rows(
            deliveries.profile_headers(make_df(spark, LINE_SCHEMA, lines)).drop(
                "dataset"
            )
        )
    ) == [
        ("A", 1, 1, 2, 2, 2, "integer"),
        ("B", 2, 0, 2, 1, 2, "double"),
        ("C", 1, 1, 2, 1, 1, "string"),
        ("D", 1, 1, 0, 0, 0, "empty"),
    ]
