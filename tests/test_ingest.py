"""Tests for CSV ingestion and validation. All malformed lines are synthetic test data."""

from __future__ import annotations

import gzip
import re
from decimal import Decimal
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError

from martwright.ingest import jobs
from martwright.ingest.inspection import compare_inferred_schema, infer_column_types
from martwright.ingest.landing import (
    STRICT_HEADER,
    list_landing_folder,
    read_csv_inferred,
    read_landing_folder,
    read_sales_csv,
    unpack_line_archive,
)
from martwright.ingest.records import (
    QUARANTINE_TABLE,
    parse_once,
    quarantine_lines,
    get_valid_records,
    get_invalid_lines,
)
from martwright.plans.cleaning import clean_sales, standardize_names
from martwright.plans.jobs import sales_mart_build
from martwright.registry import load_expected_sql
from martwright.schema import EXPORT_SCHEMA, MART_COLUMNS, PERSONAL_COLUMNS
from martwright.session import session_settings
from martwright.sources.tables import read_line_archive
from martwright.sources.warehouse import Warehouse
from martwright.streaming.jobs import stream_csv_ingest
from tests.support import (
    HEADER_LINE,
    INPUT_SCHEMAS,
    query_duckdb,
    bag,
    to_csv_line,
    list_data_files,
    create_df,
    write_landing_file,
    get_physical_plan,
    make_sale,
    write_data_dir,
)

VALID_CSV_LINE = to_csv_line(make_sale())
SWAPPED_HEADER = HEADER_LINE.replace("County,City", "City,County")


def create_archive_df(spark, *lines, first_line_no=2):
    rows = [
        ("f.csv", line_no, text)
        for line_no, text in enumerate(lines, start=first_line_no)
    ]
    return create_df(spark, rows, INPUT_SCHEMAS["sales_csv"])


def write_csv_data_dir(folder, **files):
    rows = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]
    return write_data_dir(folder, sales_csv=rows)


def test_read_preserves_field_values_and_file_name(spark, tmp_path):
    row = make_sale(
        sku=' 6" pan, "large" ',
        zip="00007",
        city="Bré ",
        age=None,
        total=Decimal("-1.5"),
    )
    write_landing_file(
        tmp_path, "march 1+2 100%.csv", to_csv_line(row), to_csv_line(row)
    )
    expected = ("march 1+2 100%.csv", *row.values())
    assert bag(read_sales_csv(spark, str(tmp_path))) == bag([expected, expected])


@pytest.mark.parametrize(
    "column, text",
    [
        ("order_id", "9223372036854775808"),
        ("order_id", "1.0"),
        ("order_id", "١"),
        ("order_date", "2023-02-29"),
        ("order_date", "0000-01-01"),
        ("order_date", "2024-03-05 10:00"),
        ("month", "3 "),
        ("price", ".5"),
        ("price", "10000000000000000"),
        ("qty_ordered", "-"),
    ],
)
def test_quarantine_reports_column_with_invalid_value(spark, column, text):
    [row] = quarantine_lines(
        create_archive_df(
            spark, VALID_CSV_LINE, to_csv_line(make_sale(**{column: text}))
        )
    ).collect()
    assert (row.line_no, row.reason, row.bad_column) == (3, "bad_value", column)


def test_quote_and_comma_combinations_match_reference_parser(spark, tmp_path):
    field_pattern = re.compile(r',(?:"((?:[^"]|"")*)(?:"|\Z)|(?!")([^,]*))(?=,|\Z)')

    def parse_fields(text):
        """Return the fields, or None if a non-comma follows a closing quote (undefined behavior)."""
        fields = []
        while match := field_pattern.match(text):
            quoted, unquoted = match.groups()
            fields.append((quoted or "").replace('""', '"') or unquoted or None)
            text = text[match.end() :]
        return None if text else fields

    suffixes = [
        "".join(chars) for n in range(6) for chars in product('a ,"\\\r', repeat=n)
    ]
    fields_by_id = {
        n: fields
        for n, text in enumerate(suffixes)
        if (fields := parse_fields("," + text))
    }
    lines = [
        f"{to_csv_line(make_sale(order_id=n)).rsplit(',', 2)[0]},{suffixes[n]}"
        for n in fields_by_id
    ]
    data_dir = write_csv_data_dir(tmp_path, a=[HEADER_LINE, *lines])
    expected = [(n, *fields) for n, fields in fields_by_id.items() if len(fields) == 2]
    records_df = jobs.sales_csv_read(spark, data_dir).select(
        "order_id", "ssn", "customer_since"
    )
    assert bag(records_df) == bag(expected)
    assert jobs.sales_csv_quarantine(spark, data_dir).count() == len(lines) - len(
        expected
    )


def test_trailing_opening_quote_parses_as_null_field(spark, tmp_path):
    write_landing_file(
        tmp_path, "f.csv", to_csv_line(make_sale(customer_since=None)) + '"'
    )
    assert read_sales_csv(spark, str(tmp_path)).first().customer_since is None


def test_unpacking_preserves_special_file_names(spark, tmp_path):
    file_names = [
        "_a.csv",
        ".b",
        "c/d.csv",
        "März 日本.csv",
        "e.csv.gz",
        "f*[1]{2}?:=#.csv",
        "G",
        "g",
    ]
    data_dir = write_csv_data_dir(
        tmp_path, **dict.fromkeys(file_names, [HEADER_LINE, VALID_CSV_LINE])
    )
    assert bag(jobs.sales_csv_read(spark, data_dir).select("file_name")) == bag(
        zip(file_names)
    )


def test_field_count_is_validated_despite_column_pruning(spark, tmp_path):
    write_landing_file(
        tmp_path,
        "f.csv",
        VALID_CSV_LINE,
        VALID_CSV_LINE + ",extra",
        VALID_CSV_LINE.rsplit(",", 1)[0],
    )
    records_df = read_sales_csv(spark, str(tmp_path))
    assert records_df.count() == len(records_df.select("sku").collect()) == 1


def test_invalid_lines_include_raw_text_and_reason(spark, tmp_path):
    bad_age_line = to_csv_line(make_sale(age="old", sku='a "b", c'))
    invalid_cases = [
        ("cut,off", "field_count", None),
        (bad_age_line.replace("Kitchen", '"Kitchen"'), "bad_value", "age"),
        *((text, "blank", None) for text in ("", "", "  ")),
        *(
            (text, "field_count", None)
            for text in ("\t", "\r", " x", '"', '""', "#", "\0a\0")
        ),
    ]
    write_landing_file(
        tmp_path, "f.csv", VALID_CSV_LINE, *(text for text, *_ in invalid_cases)
    )
    invalid_df = get_invalid_lines(read_landing_folder(spark, str(tmp_path)))
    assert bag(invalid_df) == bag(("f.csv", *case) for case in invalid_cases)


class TestOverwideLines:
    COMMAS = "," * 1_000_000
    CARRIAGE_RETURNS = "\r".join([VALID_CSV_LINE] * 600)

    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, tmp_path_factory):
        return write_csv_data_dir(
            tmp_path_factory.mktemp("wide"),
            a=[f"{HEADER_LINE}\r{cls.CARRIAGE_RETURNS}"],
            b=[
                HEADER_LINE,
                cls.COMMAS,
                to_csv_line(make_sale(sku=cls.COMMAS)),
                "",
                VALID_CSV_LINE + "," * 20_445,
            ],
            c=[
                HEADER_LINE,
                cls.CARRIAGE_RETURNS,
                VALID_CSV_LINE,
                " ",
                to_csv_line(make_sale(age="old")),
            ],
        )

    def test_read_and_inspection_jobs_skip_overwide_lines(self, spark, data_dir):
        skus_df = jobs.sales_csv_read(spark, data_dir).select("sku")
        assert bag(skus_df) == bag([(self.COMMAS,), ("blue kettle",)])
        inferred = (
            jobs.sales_csv_schema_inference(spark, data_dir).orderBy("position").first()
        )
        assert inferred == (1, "order_id", "int", 0, 3, 0, 0, 0)
        assert jobs.sales_csv_type_drift(spark, data_dir).first()[2:] == (
            "int",
            False,
            3,
        )
        header_checks_df = jobs.sales_csv_header_check(spark, data_dir).select(
            "file_name", "verdict"
        )
        assert dict(header_checks_df.collect()) == {
            "a": "field_count",
            "b": "expected",
            "c": "expected",
        }

    def test_batch_and_streaming_rejects_match_quarantine_job(
        self, spark, data_dir, tmp_path
    ):
        expected_df = jobs.sales_csv_quarantine(spark, data_dir).drop("line_no")
        reason_counts = dict(expected_df.groupBy("reason").count().collect())
        assert reason_counts == {"field_count": 3, "blank": 2, "bad_value": 1}
        for load_job in (sales_mart_build, stream_csv_ingest):
            target_dir = str(tmp_path / load_job.__name__)
            assert load_job(spark, data_dir, target_dir).count() == 2
            quarantined_df = Warehouse(spark, target_dir).read(QUARANTINE_TABLE)
            assert bag(quarantined_df.select(expected_df.columns)) == bag(expected_df)


def test_every_line_is_either_read_or_quarantined(spark, awkward_dir):
    data_line_count = (
        read_line_archive(spark, awkward_dir).filter("line_no <> 1").count()
    )
    valid_df = jobs.sales_csv_read(spark, awkward_dir)
    quarantined_df = jobs.sales_csv_quarantine(spark, awkward_dir)
    assert valid_df.count() + quarantined_df.count() == data_line_count


def test_parse_once_uses_cache_and_matches_separate_parses(
    spark, awkward_dir, tmp_path
):
    unpack_line_archive(read_line_archive(spark, awkward_dir), str(tmp_path))
    fields_df = read_landing_folder(spark, str(tmp_path))
    expected = [
        bag(get_valid_records(fields_df).drop(*PERSONAL_COLUMNS)),
        bag(get_invalid_lines(fields_df)),
    ]
    with parse_once(fields_df) as parsed_dfs:
        assert all("InMemoryTableScan" in get_physical_plan(df) for df in parsed_dfs)
        assert all(expected) and list(map(bag, parsed_dfs)) == expected


def test_strict_header_rejects_swapped_columns(spark, tmp_path):
    write_landing_file(tmp_path, "usual.csv", VALID_CSV_LINE)
    assert read_sales_csv(spark, str(tmp_path), **STRICT_HEADER).count() == 1
    (tmp_path / "swapped.csv").write_text(f"{SWAPPED_HEADER}\n{VALID_CSV_LINE}\n")
    assert read_sales_csv(spark, str(tmp_path)).count() == 2
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_sales_csv(spark, str(tmp_path), **STRICT_HEADER).count()


def test_header_check_classifies_each_header_variant(spark, tmp_path):
    data_dir = write_csv_data_dir(
        tmp_path,
        shouted=[HEADER_LINE.upper()],
        swapped=[SWAPPED_HEADER, VALID_CSV_LINE],
        longer=[HEADER_LINE + ",note", VALID_CSV_LINE],
        blank=["  ", VALID_CSV_LINE],
        lost=[None, VALID_CSV_LINE],
    )
    expected = bag(
        [
            ("shouted", "expected", None),
            ("swapped", "other_names", "county,city"),
            ("longer", "field_count", None),
            ("blank", "missing", None),
            ("lost", "missing", None),
        ]
    )
    assert bag(jobs.sales_csv_header_check(spark, data_dir)) == expected
    assert (
        bag(query_duckdb(data_dir, load_expected_sql(jobs.sales_csv_header_check))[1])
        == expected
    )


def test_detects_duplicate_files_regardless_of_line_order(spark, tmp_path):
    other_line = to_csv_line(make_sale(order_id=2))
    data_dir = write_csv_data_dir(
        tmp_path,
        a=[HEADER_LINE, VALID_CSV_LINE, other_line],
        b=[HEADER_LINE.upper(), other_line, "", VALID_CSV_LINE],
        c=[HEADER_LINE, VALID_CSV_LINE, other_line, other_line],
        d=[HEADER_LINE],
    )
    expected = bag([("a", 2, "a", False), ("b", 2, "a", True), ("c", 3, "c", False)])
    assert bag(jobs.landing_resent_files(spark, data_dir)) == expected
    assert (
        bag(query_duckdb(data_dir, load_expected_sql(jobs.landing_resent_files))[1])
        == expected
    )


def test_records_are_independent_of_part_files_and_input_splits(
    spark, awkward_dir, tmp_path
):
    expected = bag(jobs.sales_csv_read(spark, awkward_dir))
    unpack_line_archive(
        read_line_archive(spark, awkward_dir), str(tmp_path), lines_per_part=25
    )
    assert (
        max(
            row.part_count
            for row in list_landing_folder(spark, str(tmp_path)).collect()
        )
        > 3
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert bag(read_sales_csv(spark, str(tmp_path))) == expected


@pytest.mark.parametrize(
    "lines, first",
    [
        ([VALID_CSV_LINE], 2),
        (["", VALID_CSV_LINE], 1),
        ([VALID_CSV_LINE, VALID_CSV_LINE], 1),
    ],
)
def test_only_line_one_is_treated_as_header(spark, tmp_path, lines, first):
    unpack_line_archive(
        create_archive_df(spark, *lines, first_line_no=first), str(tmp_path)
    )
    assert read_sales_csv(spark, str(tmp_path)).count() == 1


def test_reads_gzipped_csv_with_custom_dialect(spark, tmp_path):
    row = make_sale(full_name="Test Person")
    text = f"{HEADER_LINE}\r\n{to_csv_line(row)}\r\n".replace(",", ";")
    (tmp_path / "f.csv.gz").write_bytes(gzip.compress(text.encode()))
    records_df = read_sales_csv(spark, str(tmp_path), sep=";", lineSep="\r\n")
    assert bag(records_df) == bag([("f.csv.gz", *row.values())])


def test_listing_reports_actual_file_sizes(spark, tmp_path):
    write_landing_file(tmp_path, "a.csv", VALID_CSV_LINE)
    write_landing_file(tmp_path, "b.csv")
    expected = [(file.name, 1, file.stat().st_size) for file in tmp_path.iterdir()]
    assert bag(list_landing_folder(spark, str(tmp_path))) == bag(expected)


def test_listing_explicit_folder_writes_no_checkpoint_files(spark, tmp_path):
    write_landing_file(tmp_path, "a.csv", VALID_CSV_LINE)
    files_before = list_data_files(spark.conf.get("spark.checkpoint.dir"))
    listing = jobs.landing_folder_listing(spark, "unused", str(tmp_path)).collect()
    assert listing == [("a.csv", (tmp_path / "a.csv").stat().st_size)]
    assert list_data_files(spark.conf.get("spark.checkpoint.dir")) == files_before


def test_listing_reports_original_size_of_large_archived_file(spark, tmp_path):
    data_dir = write_csv_data_dir(tmp_path, long=[HEADER_LINE, *"x" * 250_001])
    inventory_df = jobs.landing_file_inventory(spark, data_dir).select(
        "file_name", "size_bytes"
    )
    assert bag(jobs.landing_folder_listing(spark, data_dir)) == bag(inventory_df)


def test_single_outlier_widens_inferred_type(spark):
    outlier = make_sale(
        order_id=2**31, ref_num=2**63, year="n/a", month="1.5", zip=None
    )
    archive_df = create_archive_df(
        spark,
        "id,ref",
        VALID_CSV_LINE,
        to_csv_line(outlier),
        "cut,off",
        first_line_no=1,
    )
    rows = infer_column_types(archive_df).orderBy("position").collect()
    expected_types = ["bigint", "double", "date", "string", "string", "double", "int"]
    assert [row.inferred_type for row in rows[:7]] == expected_types
    assert [row.column_name for row in rows[:3]] == ["id", "ref", None]
    assert {sum(row[3:]) for row in rows} == {2}


def test_csv_with_inferred_schema_can_be_cleaned(spark, tmp_path):
    write_landing_file(
        tmp_path, "f.csv", VALID_CSV_LINE, to_csv_line(make_sale(qty_ordered=1))
    )
    raw_df = standardize_names(read_csv_inferred(spark, str(tmp_path)), strict=True)
    [row] = clean_sales(raw_df).collect()
    assert tuple(row.asDict()) == MART_COLUMNS
    assert (row.Qty_Ordered, row.Place_Name, row.Zip) == (2, "Ford Green", 420)


def test_compares_inferred_schema_with_declared_types(spark, tmp_path):
    (tmp_path / "f.csv").write_text(
        "Zip,age,price,User Name\n00420,35,1.50,\n00421,old,2.00,x\n"
    )
    actual = {
        row[0]: row[1:]
        for row in compare_inferred_schema(spark, str(tmp_path)).collect()
    }
    assert list(actual) == EXPORT_SCHEMA.names
    assert actual["zip"] == ("string", "int", False, 2)
    assert actual["age"] == ("int", "string", False, 2)
    assert actual["price"] == ("decimal(18,2)", "double", False, 2)
    assert actual["user_name"] == ("string", "string", True, 1)
    assert actual["sku"] == ("string", None, False, 0)


def test_type_drift_covers_every_column_even_without_files(spark, small_dir, empty_dir):
    assert all(
        row.value_count for row in jobs.sales_csv_type_drift(spark, small_dir).collect()
    )
    assert (
        jobs.sales_csv_type_drift(spark, empty_dir).filter("value_count = 0").count()
        == 36
    )
