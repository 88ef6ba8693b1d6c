"""Test bundle unpacking and loading. All archives, valid or corrupt, are synthetic."""

import hashlib
import zipfile
from collections import Counter
from datetime import date

import pytest

from tests.support import plain
from tests.support.awkward import write_tables
from tests.support.build import (
    make_bundle,
    line,
    make_log_content,
    make_7z,
    table,
    make_votes,
    make_zip,
)
from tests.support.compare import (
    assert_rows_equal,
    read_input_records,
    collect_sorted_rows,
)
from votegaps.election import STATES, Election, InvalidArgumentError
from votegaps.plans.load import load_bundles, quarantine_archives
from votegaps.plans.study import run_study
from votegaps.queries import archives, feed
from votegaps.schemas import LOG_COLUMNS
from votegaps.sources import bundles as unpacking
from votegaps.sources.bundles import (
    archive_faults,
    read_bundles,
    is_log,
    unpack_bundles,
)

LOG_CONTENT = make_log_content(line(0), line(5))
MACHINE_ARCHIVE = make_7z({"log.dat": LOG_CONTENT})


def unpack(spark, content):
    unpacked_df = unpack_bundles(
        table(spark, "bundles", [make_bundle(1, "AC", content)])
    )
    logs = collect_sorted_rows(
        unpacked_df.filter(is_log()), "member_name", "entry_no", "arquivo", "depth"
    )
    return logs, collect_sorted_rows(
        archive_faults(unpacked_df), "member_name", "arquivo", "erro"
    )


def reference_state_status(bundles, uf):
    zip_members = [
        plain.read_zip_members(row["content"]) for row in bundles if row["uf"] == uf
    ]
    return (
        "missing" if not zip_members else "failed" if None in zip_members else "loaded"
    )


def reference_load(bundles):
    logs = sorted(
        (row["uf"], member, row["bundle_id"], entry_no, arquivo, content)
        for row in bundles
        if reference_state_status(bundles, row["uf"]) == "loaded"
        for member, entry_no, arquivo, _, _, content in plain.unpack_bundle(
            row, STATES
        )[0]
    )
    ids = Counter()
    for uf, *_, arquivo, content in logs:
        for result in map(plain.judge, plain.decode_lines(content)):
            if isinstance(result, tuple):
                turno, *fields = result
                ids[uf, turno] += 1
                yield (uf, turno, ids[uf, turno], *fields, arquivo)


def test_logs_are_numbered_depth_first_and_named_after_the_innermost_archive(spark):
    inner = make_7z({"deep.jez": MACHINE_ARCHIVE, "log.dat": LOG_CONTENT})
    outer = make_7z(
        {
            "1.dat": b"",
            "old/in.jez": inner,
            "skipped.bu": MACHINE_ARCHIVE,
            "2.dat": LOG_CONTENT,
        }
    )
    members = {
        "a.logjez": outer,
        "b.pdf": MACHINE_ARCHIVE,
        "c.PDF": MACHINE_ARCHIVE,
        "sub/d.logjez": MACHINE_ARCHIVE,
    }
    logs, faults = unpack(spark, make_zip(members))
    assert faults == []
    assert logs == [
        ("a.logjez", 1, "tmp/AC/a.logjez", 1),
        ("a.logjez", 2, "tmp/AC/deep.jez", 3),
        ("a.logjez", 3, "tmp/AC/old/in.jez", 2),
        ("a.logjez", 4, "tmp/AC/a.logjez", 1),
        ("c.PDF", 1, "tmp/AC/c.PDF", 1),
    ]


def test_fault_aborts_only_the_affected_archive(spark):
    corrupt = make_7z(
        {"1.dat": LOG_CONTENT, "2.dat": LOG_CONTENT, "3.dat": LOG_CONTENT},
        wrong_checksum=["2.dat"],
    )
    outer = make_7z({"bad.jez": corrupt, "junk.jez": b"junk", "log.dat": LOG_CONTENT})
    logs, faults = unpack(
        spark,
        make_zip({"a.logjez": outer, "loose.dat": LOG_CONTENT, "void.logjez": b""}),
    )
    assert logs == [
        ("a.logjez", 1, "tmp/AC/bad.jez", 2),
        ("a.logjez", 2, "tmp/AC/a.logjez", 1),
    ]
    assert faults == [
        ("a.logjez", "tmp/AC/bad.jez", "bad_entry"),
        ("a.logjez", "tmp/AC/junk.jez", "bad_archive"),
        ("loose.dat", "tmp/AC/loose.dat", "bad_archive"),
        ("void.logjez", "tmp/AC/void.logjez", "bad_archive"),
    ]


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2]
)
def test_corrupt_zip_member_is_reported_as_bad_archive(spark, method):
    content = bytearray(
        make_zip({"a.logjez": MACHINE_ARCHIVE, "b.logjez": MACHINE_ARCHIVE}, method)
    )
    content[70] ^= 0xFF
    logs, faults = unpack(spark, bytes(content))
    assert logs == [("b.logjez", 1, "tmp/AC/b.logjez", 1)]
    assert faults == [("a.logjez", "tmp/AC/a.logjez", "bad_archive")]


def test_nesting_depth_is_unlimited(spark):
    archive = MACHINE_ARCHIVE
    for _ in range(1_100):
        archive = make_7z({"in.jez": archive})
    assert unpack(spark, make_zip({"a": archive})) == (
        [("a", 1, "tmp/AC/in.jez", 1_101)],
        [],
    )


def test_members_logs_and_faults_match_reference(spark, data_dir):
    members, logs, faults = [], [], []
    for row in read_input_records(data_dir, "bundles"):
        bundle_id, uf = row["bundle_id"], row["uf"]
        for name, content in (plain.read_zip_members(row["content"]) or {}).items():
            members.append((bundle_id, name, uf, len(content), plain.is_denied(name)))
        bundle_logs, bundle_faults = plain.unpack_bundle(row, STATES)
        for member, entry_no, *location, content in bundle_logs:
            digest = hashlib.sha256(content).hexdigest()
            logs.append(
                (bundle_id, member, entry_no, uf, *location, len(content), digest)
            )
        faults += [(bundle_id, uf, *fault) for fault in bundle_faults]
    assert_rows_equal(archives.scan_zip_members(spark, data_dir), members)
    allowed_members = [
        member[:-1] for member in members if member[2] in STATES and not member[-1]
    ]
    assert_rows_equal(archives.filter_members(spark, data_dir), allowed_members)
    assert_rows_equal(archives.explode_archives(spark, data_dir), logs)
    assert_rows_equal(archives.skip_bad_archives(spark, data_dir), faults)


def test_loaded_table_matches_reference(spark, data_dir):
    assert_rows_equal(
        archives.ingest_logs(spark, data_dir),
        reference_load(read_input_records(data_dir, "bundles")),
    )


def test_study_summary_matches_reference(spark, data_dir):
    bundles = read_input_records(data_dir, "bundles")
    loaded = [
        dict(zip(LOG_COLUMNS, row, strict=True)) for row in reference_load(bundles)
    ]

    def summarize(uf, turno):
        rows = [row for row in loaded if (row["uf"], row["turno"]) == (uf, turno)]
        series = plain.series_gaps(rows).values()
        bucket_count = len({gap for gaps in series for *_, gap in gaps}) + bool(series)
        run_lengths = [
            len(run) for gaps in series for run in plain.find_series_runs(gaps)
        ]
        counts = (len(rows), sum(row["voto_computado"] for row in rows), len(series))
        return (
            uf,
            turno,
            reference_state_status(bundles, uf),
            *counts,
            bucket_count,
            len(run_lengths),
            sum(run_lengths),
        )

    expected = [summarize(uf, turno) for uf in STATES for turno in (1, 2)]
    assert_rows_equal(archives.bundles_to_reports(spark, data_dir), expected)


def test_streaming_ingest_ledger_matches_reference(spark, data_dir):
    def build_ledger_entry(row):
        logs, faults = plain.unpack_bundle(row, STATES)
        status = next(
            (fault for member, _, fault in faults if member is None), "loaded"
        )
        results = [
            plain.judge(text) for log in logs for text in plain.decode_lines(log[-1])
        ]
        is_vote = [result[-1] for result in results if isinstance(result, tuple)]
        counts = (
            len(is_vote),
            sum(is_vote),
            sum(isinstance(result, str) for result in results),
        )
        return (row["bundle_id"], row["uf"], status, len(logs), *counts)

    ledger_df = feed.stream_ingest_bundles(spark, data_dir)
    assert_rows_equal(
        ledger_df, map(build_ledger_entry, read_input_records(data_dir, "bundles"))
    )


def test_loading_from_zip_folder_matches_loading_from_table(
    spark, awkward_dir, tmp_path, warehouse
):
    bundles = read_input_records(awkward_dir, "bundles")
    folder = tmp_path / "zips à 100%"
    folder.mkdir()
    for row in bundles:
        (folder / f"{row['uf']}-{row['bundle_id']:03}.zip").write_bytes(row["content"])
    statuses = load_bundles(read_bundles(spark, str(folder)), warehouse)
    assert statuses == {uf: reference_state_status(bundles, uf) for uf in STATES}
    assert_rows_equal(warehouse.logs.read(), reference_load(bundles))


def test_folder_listing_includes_empty_zips_and_skips_other_extensions(spark, tmp_path):
    folder = tmp_path / "a+b [1]"
    folder.mkdir()
    for name in (
        "SP.zip",
        "AC-2.zip",
        "SP.old.zip",
        "SP (1).zip",
        "RJ.ZIP",
        "notes.txt",
    ):
        (folder / name).touch()
    bundles = collect_sorted_rows(read_bundles(spark, str(folder)))
    assert [row[:2] for row in bundles] == [
        (1, "AC"),
        (2, "SP (1)"),
        (3, "SP.old"),
        (4, "SP"),
    ]
    assert bundles[1][2].endswith(f"{folder}/SP (1).zip")
    assert collect_sorted_rows(read_bundles(spark, str(tmp_path / "nowhere"))) == []


def test_download_audit_reports_missing_and_corrupt_bundles(spark, tmp_path):
    files = [
        (1, "AC.zip", make_zip({"a": MACHINE_ARCHIVE, "b": MACHINE_ARCHIVE})),
        (1, "AL.zip", make_zip({"a": MACHINE_ARCHIVE, "b": b"junk"})),
        (1, "AM.zip", b""),
        (2, "AC.zip", make_zip({})),
        *(
            (3, name, make_zip({"a": MACHINE_ARCHIVE}))
            for name in ("ac.zip", "AC (1).zip", "AC.zip.part")
        ),
    ]
    columns = ("file_id", "folder_id", "file_name", "content")
    write_tables(
        tmp_path,
        zip_files=[dict(zip(columns, (n, *file))) for n, file in enumerate(files)],
    )
    audit = collect_sorted_rows(archives.download_folder_audit(spark, str(tmp_path)))
    assert len(audit) == 3 * len(STATES)
    assert [row for row in audit if row[2:] != ("missing", 0, 0, 0)] == [
        (1, "AC", "sound", 2, 2 * len(LOG_CONTENT), 0),
        (1, "AL", "damaged", 1, len(LOG_CONTENT), 1),
        (1, "AM", "unreadable", 0, 0, 0),
        (2, "AC", "sound", 0, 0, 0),
    ]


def test_load_unzips_each_bundle_once(spark, warehouse, monkeypatch):
    unzip_count = spark.sparkContext.accumulator(0)
    unzip = unpacking._unzip_members

    def count_and_unzip(rows):
        for row in rows:
            unzip_count.add(1)
            yield from unzip([row])

    monkeypatch.setattr(unpacking, "_unzip_members", count_and_unzip)
    bundles = [
        make_bundle(bundle_id, "AC", make_zip({"a": MACHINE_ARCHIVE}))
        for bundle_id in range(5)
    ]
    load_bundles(table(spark, "bundles", bundles), warehouse)
    assert (unzip_count.value, warehouse.logs.read().count()) == (5, 10)


def test_load_uses_custom_election_dates_and_vote_message(spark, warehouse):
    election = Election((date(2018, 10, 7), date(2018, 10, 28)), vote_message="Voto")
    content = make_log_content(
        line("28/10/2018 09:00:00", mensagem="Voto"),
        line("07/10/2018 09:00:00"),
        line(),
    )
    bundles = [make_bundle(1, "AC", make_zip({"a": make_7z({"log.dat": content})}))]
    load_bundles(table(spark, "bundles", bundles), warehouse, election=election)
    assert collect_sorted_rows(warehouse.logs.read(), "turno", "voto_computado") == [
        (1, False),
        (2, True),
    ]


def test_load_overwrites_only_loaded_partitions(spark, warehouse):
    partitions = [("AC", 1), ("AC", 2), ("AL", 2), ("AM", 2), ("AP", 2), ("BA", 2)]
    existing_rows = [
        row for partition in partitions for row in make_votes(*partition, old=[0])
    ]
    warehouse.logs.append(table(spark, "log_records", existing_rows))
    valid_zip = make_zip(
        {"a": make_7z({"log.dat": make_log_content(line(), "junk")}), "b": b"junk"}
    )
    contents = [
        ("AC", valid_zip),
        ("AL", valid_zip),
        ("AL", b"junk"),
        ("AM", make_zip({})),
        ("BA", valid_zip),
    ]
    bundles_df = table(
        spark, "bundles", [make_bundle(i, *entry) for i, entry in enumerate(contents)]
    )
    expected = {"AC": "loaded", "AL": "failed", "AM": "loaded", "AP": "missing"}
    for _ in range(2):
        assert load_bundles(bundles_df, warehouse, expected, [2]) == expected
        assert collect_sorted_rows(warehouse.logs.read(), "uf", "turno", "arquivo") == [
            ("AC", 1, "old"),
            ("AC", 2, "tmp/AC/a"),
            ("AL", 2, "old"),
            ("AP", 2, "old"),
            ("BA", 2, "old"),
        ]
        rejects = collect_sorted_rows(
            warehouse.rejected_lines.read(), "arquivo", "linha", "registro", "erro"
        )
        assert rejects == [("tmp/AC/a", 2, "junk", "field_count")]
        faults = collect_sorted_rows(warehouse.archive_faults.read(), "uf", "erro")
        assert faults == [
            ("AC", "bad_archive"),
            ("AL", "bad_archive"),
            ("AL", "bad_bundle"),
        ]
        assert collect_sorted_rows(
            warehouse.line_counts.read(), "linhas", "turno_2", "rejected"
        ) == [(2, 1, 1)]
    assert collect_sorted_rows(warehouse.load_history.read(), "uf", "status") == sorted(
        [*expected.items()] * 2
    )


def test_repaired_bundle_is_removed_from_quarantine(spark, warehouse):
    invalid_bundles = [make_bundle(1, "AC", b"junk"), make_bundle(2, "", b"junk")]
    quarantine_archives(table(spark, "bundles", invalid_bundles), warehouse)
    faults = collect_sorted_rows(warehouse.archive_faults.read(), "uf", "erro")
    assert faults == [("", "bad_uf"), ("AC", "bad_bundle")]
    quarantine_archives(
        table(spark, "bundles", [make_bundle(1, "AC", make_zip({}))]), warehouse
    )
    assert collect_sorted_rows(warehouse.archive_faults.read()) == []


def test_study_reports_only_loaded_states(spark, warehouse, tmp_path):
    bundles = [
        make_bundle(1, "AC", make_zip({"a": MACHINE_ARCHIVE})),
        make_bundle(2, "AL", b"junk"),
    ]
    run_study(table(spark, "bundles", bundles), warehouse)
    reports = sorted(path.name for path in tmp_path.glob("warehouse/*/*.csv"))
    assert reports == ["AC-1t-10s-5q.csv", "AC-1t.csv", "AC-2t-10s-5q.csv", "AC-2t.csv"]


@pytest.mark.parametrize(
    "arguments", [{"ufs": ["sp"]}, {"turnos": [3]}, {"max_gap": 0}], ids=str
)
def test_study_fails_fast_on_invalid_arguments(warehouse, tmp_path, arguments):
    with pytest.raises(InvalidArgumentError):
        run_study(None, warehouse, **arguments)
    assert not list(tmp_path.iterdir())
