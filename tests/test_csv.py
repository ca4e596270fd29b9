"""Tests for CSV ingestion. All malformed inputs are synthetic."""

import gzip
import random
import zlib

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, posexplode, spark_partition_id, transform, when

from payscope.functions.csv_text import split_fields, unquote
from payscope.plans import files
from payscope.schemas import LOAD_FIELDS
from payscope.session import session_setting
from payscope.sources.csv_blocks import parse_splits
from payscope.sources.csv_files import open_blocks, open_csv, parse_texts
from payscope.sources.csv_pieces import splits_from_lines
from payscope.sources.csv_records import check_files, extract, extract_records
from tests import by_hand
from tests.helpers import (
    assert_same_rows,
    create_input_df,
    group_by_key,
    read_input_rows,
)

HEADER = ",".join(LOAD_FIELDS)


def generate_random_texts(n_texts: int, max_parts: int) -> list[str]:
    rng = random.Random(n_texts)
    parts = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "é📈",
        " ",
        "\\",
        "\x85",
    ]
    return [
        "".join(rng.choices(parts, k=rng.randrange(max_parts))) for _ in range(n_texts)
    ]


def parse_fields(records):
    return transform(records, lambda record: transform(split_fields(record), unquote))


def check_by_hand(file: dict) -> tuple:
    parsed = by_hand.parse_csv(file["csv_text"])
    if parsed is None:
        return file["file_id"], "unreadable", *[None] * 5
    header, *records = parsed
    missing_columns = [name for name in LOAD_FIELDS if name not in header]
    n_short = sum(len(record) < len(header) for record in records)
    n_long = sum(len(record) > len(header) for record in records)
    status = "missing_columns" if missing_columns else "ok"
    return (
        file["file_id"],
        status,
        header,
        missing_columns,
        len(records),
        n_short,
        n_long,
    )


def test_parsing_random_text_matches_reference(spark):
    texts = generate_random_texts(8000, 14)
    chunks = parse_texts(
        create_input_df(spark, "salary_files", [{"csv_text": text} for text in texts])
    )
    actual = chunks.select(
        when(col("header").isNotNull(), parse_fields("records"))
    ).collect()
    assert {t: row[0] for t, row in zip(texts, actual)} == {
        t: by_hand.parse_csv(t) for t in texts
    }


def test_long_fields_and_wide_records_are_not_truncated(spark):
    title = 'a",\n' * 200_000
    text = f'{HEADER}\n"{title.replace(chr(34), 2 * chr(34))}",1' + ',"x"' * 100_000
    chunks = parse_texts(
        create_input_df(spark, "salary_files", [{"file_id": 1, "csv_text": text}])
    )
    assert_same_rows(extract_records(chunks), [(1, 1, title, "1", "x", "x")])


def test_extract_selects_load_columns_and_lists_rejected_files(
    spark, data_dir, warehouse
):
    input_files = read_input_rows(data_dir, "salary_files")
    expected = [record.values() for record in by_hand.all_csv_records(input_files)]
    assert_same_rows(files.csv_extract(spark, data_dir, warehouse), expected)
    rejected = [
        check[:2] for check in map(check_by_hand, input_files) if check[1] != "ok"
    ]
    assert_same_rows(
        warehouse.read("rejected_files").select("file_id", "reason"), rejected
    )


def test_extract_all_columns_matches_names_case_insensitively(
    spark, data_dir, warehouse
):
    input_files = read_input_rows(data_dir, "salary_files")
    expected = [
        record.values()
        for record in by_hand.all_csv_records(input_files, all_columns=True)
    ]
    assert_same_rows(
        files.csv_extract_all_columns(spark, data_dir, warehouse), expected
    )
    rejected = [
        [f["file_id"]] for f in input_files if by_hand.csv_records(f, True) is None
    ]
    assert_same_rows(
        warehouse.read("csv_records_rejected_files").select("file_id"), rejected
    )


def test_file_check_counts_short_and_long_records(spark, data_dir):
    expected = map(check_by_hand, read_input_rows(data_dir, "salary_files"))
    assert_same_rows(files.csv_file_check(spark, data_dir), expected)


@pytest.mark.parametrize("whole_file_bytes", [2**30, 0], ids=["large only", "all"])
def test_large_file_is_split_across_partitions(spark, odd_tables, whole_file_bytes):
    text = HEADER + "".join(
        f'\n"chief,\nno. {i}",{i},senior,Remote' for i in range(40_000)
    )
    input_files = [*odd_tables["salary_files"], {"file_id": -1, "csv_text": text}]
    input_files.append({"file_id": -2, "csv_text": text + ',"cut off'})
    chunks = open_csv(
        spark,
        create_input_df(spark, "salary_files", input_files),
        None,
        whole_file_bytes,
    )
    assert_same_rows(check_files(chunks), map(check_by_hand, input_files))
    records_df = extract_records(chunks)
    assert_same_rows(
        records_df, [record.values() for record in by_hand.all_csv_records(input_files)]
    )
    assert (
        records_df.filter("file_id = -1")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )


@pytest.mark.parametrize("whole_file_bytes", [2**20, 0], ids=["whole", "in blocks"])
def test_directory_source_matches_table_source(
    spark, odd_tables, tmp_path, whole_file_bytes
):
    texts = {
        f"pay [{file['file_id']}] 100%+.csv": file["csv_text"] or ""
        for file in odd_tables["salary_files"]
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 4000):
        chunks = open_csv(spark, str(tmp_path), whole_file_bytes=whole_file_bytes)
    file_rows = (
        chunks.filter("first_record_no = 0")
        .select("file_id", "file_name", "digest")
        .collect()
    )
    input_files = [
        {
            "file_id": file_id,
            "csv_text": texts[path.rpartition("/")[2]],
            "digest": digest,
        }
        for file_id, path, digest in file_rows
    ]
    assert len(input_files) == len(texts)
    assert_same_rows(check_files(chunks), map(check_by_hand, input_files))
    expected = [record.values() for record in by_hand.all_csv_records(input_files)]
    assert_same_rows(extract_records(chunks), expected)
    accepted = [file for file in input_files if by_hand.csv_records(file) is not None]
    assert extract(chunks).rejected_files.count() == len(input_files) - len(accepted)
    contents = {(file["digest"], file["csv_text"]) for file in accepted}
    assert len(contents) == len(dict(contents)) == len({text for _, text in contents})


@pytest.mark.parametrize("piece_lines", [1, 3])
def test_handles_block_boundaries_inside_quoted_fields(spark, tmp_path, piece_lines):
    texts = {f"{i}.csv": text for i, text in enumerate(generate_random_texts(40, 300))}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 150):
        lines_df = spark.read.text(str(tmp_path), lineSep="\n")
        _, chunks = parse_splits(
            splits_from_lines(lines_df, col("_metadata.file_name"), piece_lines)
        )
    actual_df = chunks.select(
        "file_id", "first_record_no", posexplode(parse_fields("records"))
    )
    expected = [
        (name, record_no, fields)
        for name, text in texts.items()
        for record_no, fields in enumerate(by_hand.parse_csv(text) or [])
    ]
    assert_same_rows(
        actual_df.selectExpr("file_id", "first_record_no + pos", "col"), expected
    )


def build_edge_case_files() -> dict[str, bytes]:
    text = f"{HEADER}\nIngénieur,1,a,b\r\nDev,2,a,b\n"
    bom = "\N{BYTE ORDER MARK}"
    large_csv = (text + "Dev,3,a,b\n" * 60_000).encode()
    compressed = gzip.compress(text.encode())
    return {
        "plain.csv": text.encode(),
        "other line ends.csv": text.replace("\r", "")
        .replace("\nIng", "\r\nIng")
        .encode(),
        "no last feed.csv": text[:-1].encode(),
        "last return.csv": f"{text[:-1]}\r".encode(),
        "marked.csv": f"{bom}{text}".encode(),
        "marked, last return.csv": f"{bom}{text[:-1]}\r".encode(),
        "marked twice.csv": f"{bom}{bom}{text}".encode(),
        "only a mark.csv": bom.encode(),
        "replacement sign.csv": f"{text}\ufffd".encode(),
        "latin-1.csv": text.encode("latin-1"),
        "utf-16.csv": text.encode("utf-16"),
        "long.csv": large_csv,
        "late bad byte.csv": large_csv + b"\xe9",
        "empty.csv": b"",
        "packed.csv.gz": compressed,
        "two members.csv.gz": gzip.compress(large_csv[:58])
        + gzip.compress(large_csv[58:]),
        "cut off.csv.gz": compressed[:-3],
        "with a tail.csv.gz": compressed + b"tail",
        "not packed.csv.gz": text.encode(),
        "packed after all.csv": compressed,
        "not packed.csv.bz2": text.encode(),
    }


def try_decode_file(name: str, content: bytes) -> tuple[str | None, str | None]:
    try:
        return (
            gzip.decompress(content) if name.endswith(".gz") else content
        ).decode(), None
    except UnicodeDecodeError:
        return None, "not_utf8"
    except (OSError, EOFError, zlib.error):
        return None, "broken_gzip"


def assert_read_matches_reference(
    records_df, rejected_df, contents: dict[int, tuple[str, bytes]]
) -> None:
    input_files, statuses = [], {}
    for file_id, named_content in contents.items():
        text, decode_error = try_decode_file(*named_content)
        input_files.append({"file_id": file_id, "csv_text": text})
        statuses[file_id] = decode_error or check_by_hand(input_files[-1])[1]
    assert_same_rows(
        records_df, [record.values() for record in by_hand.all_csv_records(input_files)]
    )
    expected = [
        file_status for file_status in statuses.items() if file_status[1] != "ok"
    ]
    assert_same_rows(rejected_df.select("file_id", "reason"), expected)


def test_all_readers_return_same_records_statuses_and_digests(spark, tmp_path):
    contents, digests = build_edge_case_files(), set()
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    blocks = [
        {
            "file_id": file_id,
            "block_id": start,
            "block_bytes": content[start : start + size],
        }
        for file_id, content in enumerate(contents.values())
        for size in [2 + len(content) // 100]
        for start in range(0, len(content), size)
    ]
    files_df = spark.createDataFrame(
        list(enumerate(contents)), "file_id bigint, file_name string"
    )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 200_000):
        reader_outputs = [
            open_csv(spark, str(tmp_path), whole_file_bytes=n) for n in (2**30, 0)
        ]
    for chunks in [
        *reader_outputs,
        open_blocks(files_df, create_input_df(spark, "export_blocks", blocks)),
    ]:
        result = extract(chunks, file_details=["digest"])
        file_rows = result.files.collect()
        names = {file.file_id: file.file_name.rpartition("/")[2] for file in file_rows}
        assert sorted(names.values()) == sorted(contents)
        by_id = {file_id: (name, contents[name]) for file_id, name in names.items()}
        assert_read_matches_reference(result.records, result.rejected_files, by_id)
        digests |= {
            (try_decode_file(*by_id[f.file_id]), f.digest)
            for f in file_rows
            if f.header
        }
    assert len(digests) == len(dict(digests)) == len({digest for _, digest in digests})


def test_reads_sample_exports_from_blocks(spark, sample_dir, warehouse):
    blocks = sorted(
        read_input_rows(sample_dir, "export_blocks"),
        key=lambda block: block["block_id"],
    )
    blocks_by_file = group_by_key(
        (block["file_id"], block["block_bytes"]) for block in blocks
    )
    contents = {
        file["file_id"]: (
            ".gz" * file["gz_suffix"],
            b"".join(blocks_by_file.get(file["file_id"], [])),
        )
        for file in read_input_rows(sample_dir, "export_files")
    }
    records_df = files.export_extract(spark, sample_dir, warehouse)
    assert_read_matches_reference(
        records_df, warehouse.read("rejected_exports"), contents
    )


def test_missing_source_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        open_csv(spark, str(tmp_path / "nowhere"))
