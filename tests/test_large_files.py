"""Large CSV files and archives, read by several tasks."""

import csv
import io
import random
import zipfile

import pytest

from shelfcast.sources.archives import read_archive_lines

COLUMNS = [("id", "bigint"), ("note", "string"), ("price", "double")]


def table(n, seed):
    """Rows made up here; many notes hold line breaks, quotes and commas."""
    rng = random.Random(seed)
    note = lambda: "".join(rng.choice(['a', 'b"', ",", "\n", " c"]) for _ in range(rng.randint(1, 8))).strip() or "x"
    return [(i, note() if i % 3 else "plain", i / 4) for i in range(n)]


def as_csv(rows):
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    writer.writerows([("id", "note", "price"), *rows])
    return out.getvalue()


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_archives_are_read_member_by_member(spark, tmp_path):
    texts = {f"part{i}.csv": "".join(f"{i},{j}\r\n" for j in range(12_000)) for i in range(4)}
    with zipfile.ZipFile(tmp_path / "big.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in {**texts, "notes.txt": "x", "empty.csv": ""}.items():
            archive.writestr(name, text)
    data = (tmp_path / "big.zip").read_bytes()
    (tmp_path / "cut.zip").write_bytes(data[: len(data) // 2])
    (tmp_path / "flipped.zip").write_bytes(data[:60] + bytes(b ^ 255 for b in data[60:90]) + data[90:])
    df = read_archive_lines(spark, str(tmp_path))
    assert df.rdd.getNumPartitions() == 5 + 1 + 5
    rows = df.collect()
    good = sorted((r.member, r.line_no, r.line) for r in rows if r.archive.endswith("big.zip"))
    assert good == sorted((n, k, line) for n, t in texts.items() for k, line in enumerate(t.split("\r\n")[:-1], 1))
    errors = {(r.archive.rsplit("/", 1)[1], r.member) for r in rows if r.error}
    assert errors == {("cut.zip", None), ("flipped.zip", "part0.csv")}
    assert read_archive_lines(spark, str(tmp_path / "big.zip")).count() == 48_000
    (tmp_path / "nothing").mkdir()
    assert read_archive_lines(spark, str(tmp_path / "nothing")).count() == 0
