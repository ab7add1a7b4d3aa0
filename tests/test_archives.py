"""Zip archive reader on archives built in the test (made-up report lines)."""

import io
import os
import tempfile
import zipfile

from bidlake.sources.archives import read_archives


def test_reads_members_and_inner_zips(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inner = io.BytesIO()
    with zipfile.ZipFile(inner, "w") as iz:
        iz.writestr("B_0.CSV", "I,X,T,1,A\nD,X,T,1,1\n")
    with zipfile.ZipFile(os.path.join(folder, "REP_20240315_000001.zip"), "w") as zf:
        zf.writestr("A_0.CSV", '\r\nC,head\r\nD,"a, b",2\r\nlast line without break')
        zf.writestr("INNER_0.zip", inner.getvalue())
        zf.writestr("notes.txt", "not a report")
    got = sorted(tuple(r) for r in read_archives(spark, folder).collect())
    assert got == [
        ("REP_20240315_000001.zip", "A_0.CSV", 1, ""),
        ("REP_20240315_000001.zip", "A_0.CSV", 2, "C,head"),
        ("REP_20240315_000001.zip", "A_0.CSV", 3, 'D,"a, b",2'),
        ("REP_20240315_000001.zip", "A_0.CSV", 4, "last line without break"),
        ("REP_20240315_000001.zip", "INNER_0.zip/B_0.CSV", 1, "I,X,T,1,A"),
        ("REP_20240315_000001.zip", "INNER_0.zip/B_0.CSV", 2, "D,X,T,1,1"),
    ]


def test_sections_found_while_unpacking_match_the_scan(spark):
    from bidlake.sources.reports import split_sections

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up report with a comment line, two sections and a repeated table.
    text = "C,head\nI,R,T,1,A,B\nD,R,T,1,1,2\nI,R,U,1,C\nD,R,U,1,3\ni,R,T,2,A\nD,R,T,2,4\nC,END OF REPORT,7\n"
    with zipfile.ZipFile(os.path.join(folder, "REP_20240315_000001.zip"), "w") as zf:
        zf.writestr("A_0.CSV", text)
    with_sections = read_archives(spark, folder, sections=True)
    plain = read_archives(spark, folder)
    got = sorted(tuple(r) for r in split_sections(with_sections).collect())
    expected = sorted(tuple(r) for r in split_sections(plain).collect())
    assert got == expected and len(got) == 3


def test_inventory_reports_empty_and_broken_archives(spark):
    from bidlake.sources.archives import archive_inventory

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with zipfile.ZipFile(os.path.join(folder, "GOOD_20240315.zip"), "w") as zf:
        zf.writestr("a.CSV", "D,1\n")
        zf.writestr("b.csv", "D,2\n")
    with zipfile.ZipFile(os.path.join(folder, "EMPTY_20240315.zip"), "w") as zf:
        zf.writestr("readme.txt", "no report here")
    # Made-up broken archive: not zip bytes at all.
    with open(os.path.join(folder, "BROKEN_20240315.zip"), "wb") as fh:
        fh.write(b"not a zip")
    got = {r["ARCHIVE"]: (r["csv_members"], r["error"] is not None) for r in archive_inventory(spark, folder).collect()}
    assert got == {"GOOD_20240315.zip": (2, False), "EMPTY_20240315.zip": (0, False), "BROKEN_20240315.zip": (0, True)}
    assert read_archives(spark, folder).count() == 2


def test_deep_inner_zips_are_read_and_broken_ones_reported(spark):
    from bidlake.sources.archives import archive_inventory

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    name, content = "a.CSV", b"D,1\n"
    for _ in range(6):
        packed = io.BytesIO()
        with zipfile.ZipFile(packed, "w") as zf:
            zf.writestr(name, content)
            zf.writestr("BROKEN.zip", b"made up: not zip bytes")
        name, content = "INNER.zip", packed.getvalue()
    with open(os.path.join(folder, "REP_20240315.zip"), "wb") as file:
        file.write(content)
    assert [r["MEMBER"] for r in read_archives(spark, folder).collect()] == ["INNER.zip/" * 5 + "a.CSV"]
    row = archive_inventory(spark, folder).first()
    assert row["csv_members"] == 1 and row["error"].count("BROKEN.zip") == 6
