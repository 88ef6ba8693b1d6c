"""Test 7z archive extraction. The corrupted archives are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, lit

from tests.support import plain
from tests.support.build import make_bundle, make_7z, table
from tests.support.compare import assert_rows_equal, read_input_records
from votegaps.session import create_local_dataframe
from votegaps.sources.bundles import archive_faults, is_log, unpack_bundles
from votegaps.sources.sevenzip import walk_archive

FILES = {
    "log.dat": b"first \xe8\x00\x00\x00\x00" * 40_000,
    "empty.dat": b"",
    "old/noise.dat": random.Random(0).randbytes(300),
    "seção (1).dat": b"last",
}


def unpack(spark, *archives):
    """Return a list per archive, with (name, content) for each log and a reason for each fault."""
    archives_df = create_local_dataframe(
        spark, enumerate(archives), "number int, content binary"
    ).repartition(2)
    entries_df = archives_df.select(
        "number", walk_archive(spark, lit("a"), col("content"))
    )
    return [
        [entry.archive_fault or (entry.entry_name, entry.content) for entry in entries]
        for _, entries in sorted(entries_df.collect())
    ]


def make_7z_with_jvm(spark, methods):
    commons_compress = spark._jvm.org.apache.commons.compress
    sevenz = commons_compress.archivers.sevenz
    channel = commons_compress.utils.SeekableInMemoryByteChannel()
    archive = sevenz.SevenZOutputFile(channel)
    method_chain = (sevenz.SevenZMethod.valueOf(method) for method in methods)
    archive.setContentMethods(
        [sevenz.SevenZMethodConfiguration(method) for method in method_chain]
    )
    for name, content in FILES.items():
        entry = sevenz.SevenZArchiveEntry()
        entry.setName(name)
        archive.putArchiveEntry(entry)
        archive.write(content)
        archive.closeArchiveEntry()
    archive.finish()
    return channel.array()[: channel.size()]


@pytest.mark.parametrize(
    "methods",
    [
        "COPY",
        "LZMA",
        "LZMA2",
        "DEFLATE",
        "BZIP2",
        "BCJ_X86_FILTER LZMA2",
        "DELTA_FILTER LZMA2",
    ],
)
def test_reads_every_compression_method_and_filter(spark, methods):
    assert unpack(spark, make_7z_with_jvm(spark, methods.split())) == [[*FILES.items()]]


def test_extracts_files_in_archive_order_and_skips_directories(spark):
    archives = (make_7z({"old.dat": None, **FILES}, solid) for solid in (True, False))
    assert unpack(spark, *archives) == [[*FILES.items()]] * 2


def test_archives_from_different_archivers_match_reference_reader(spark, sample_dir):
    zip_files = read_input_records(sample_dir, "zip_files")
    bundles = [make_bundle(row["file_id"], "AC", row["content"]) for row in zip_files]
    expected_logs, expected_faults = [], []
    for row in bundles:
        entries, faults = plain.unpack_bundle(row, ["AC"])
        expected_logs += [(row["bundle_id"], *entry) for entry in entries]
        expected_faults += [(row["bundle_id"], "AC", *fault) for fault in faults]
    unpacked_df = unpack_bundles(table(spark, "bundles", bundles))
    assert expected_logs and expected_faults
    assert_rows_equal(unpacked_df.filter(is_log()).drop("uf", "fault"), expected_logs)
    assert_rows_equal(archive_faults(unpacked_df), expected_faults)


def test_invalid_or_truncated_input_is_reported_as_bad_archive(spark):
    assert (
        unpack(spark, b"", b"plain text " * 9, make_7z(FILES)[:-1])
        == [["bad_archive"]] * 3
    )


def test_corrupt_entry_stops_extraction_and_keeps_earlier_files(spark):
    corrupted_archive = bytearray(make_7z(FILES))
    corrupted_archive[350] ^= 0xFF
    results = unpack(
        spark,
        make_7z(FILES, wrong_checksum=["old/noise.dat"]),
        bytes(corrupted_archive),
    )
    assert results == [[*list(FILES.items())[:2], "bad_entry"]] * 2


def test_single_byte_corruption_never_returns_wrong_content(spark):
    valid_archive = make_7z(FILES | {"log.dat": b"first " * 40})
    corrupted_archives = (
        valid_archive[:i] + bytes([valid_archive[i] ^ 0x55]) + valid_archive[i + 1 :]
        for i in range(len(valid_archive))
    )
    (expected,) = unpack(spark, valid_archive)
    for *logs, last_entry in unpack(spark, *corrupted_archives):
        assert logs == expected[: len(logs)] and last_entry in (
            "bad_archive",
            "bad_entry",
            expected[-1],
        )
