import datetime as dt
import io
import zipfile

import pytest
from shelfcast.sources.knowledge_json import read_knowledge_json

FILES = "path string, length long, modified_at timestamp, content binary"
TRAIN = (
    'id,date,store_nbr,family,sales,onpromotion\n'
    '1,2017-01-01,1,"WINE ""RESERVE""",inf,NA\n'
    '2,2017-01-02,2,"A, B",-inf,3\n'
    '3,2017-01-03,x,BAKERY,,None\n'
)


def zipped(members: dict) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


@pytest.fixture(scope="module")
def files(spark):
    # Made-up dataset folders: one plain, one archived, one with a truncated archive.
    now = dt.datetime(2024, 1, 1)
    good = zipped({"train.csv": "id,date,store_nbr,family\n7,2017-02-01,3,DAIRY\r\n", "test.csv": "id\n1\n",
                   "notes.txt": "x"})
    rows = [
        ("/d/a/train.csv", 1, now, bytearray(TRAIN.encode())),
        ("/d/a/test.csv", 1, now, bytearray(b"id,date\n9,2017-01-04\n")),
        ("/d/a/Sample_Submission.csv", 1, now, bytearray(b"id,sales\n9,0\n")),
        ("/d/a/oil.csv", 1, now, bytearray(b"date,dcoilwtico\n")),
        ("/d/a/stores_extra.csv", 1, now, bytearray(b"store_nbr\n")),
        ("/d/b/bundle.zip", 1, now, bytearray(good)),
        ("/d/c/bundle.zip", 1, now, bytearray(good[: len(good) // 2])),
        ("/d/c/README.txt", 1, now, bytearray(b"notes")),
    ]
    return spark.createDataFrame(rows, FILES)


def test_knowledge_json_layouts(spark, tmp_path):
    # Made-up knowledge files in both layouts, plus a broken file and a non-object item.
    (tmp_path / "a.json").write_text('[{"doc_id": 1, "content": "x"}, 5, {"doc_id": 2, "title": "T", "tags": ["k"]}]')
    (tmp_path / "b.json").write_text('{"k1": {"doc_id": 3,\n "type": "tip"},\n "k2": "no"}\n')
    (tmp_path / "c.json").write_text('{"broken": ')
    got = {r.doc_id: r for r in read_knowledge_json(spark, str(tmp_path)).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1].title, got[1].content, got[1].type, got[1].tags, got[1].source) == ("Untitled", "x", "general", [],
                                                                                        "a.json")
    assert (got[2].title, got[2].tags) == ("T", ["k"])
    assert (got[3].title, got[3].type, got[3].content) == ("k1", "tip", "")


def _folder_files(path):
    import os

    rows = __import__("pandas").read_parquet(path)
    files = {}
    for r in rows.itertuples():
        folder, name = os.path.split(r.path)
        files.setdefault(folder, {})[name] = bytes(r.content)
        if r.path.endswith(".zip"):
            try:
                with zipfile.ZipFile(io.BytesIO(bytes(r.content))) as zf:
                    members = {i.filename: zf.read(i) for i in zf.infolist()}
                files[folder].update(members)
            except Exception:
                pass
    return files


def test_readiness_and_train_rows_match_plain_python(spark):
    import csv
    import os

    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    folders = _folder_files(f"{data}/dataset_files.parquet")
    from shelfcast.plans import intake

    ready = {r.dataset: r for r in intake.bundle_readiness(spark, data, out_dir=None).collect()}
    n_rows = 0
    for folder, files in folders.items():
        r = ready[folder]
        assert r.has_train == ("train.csv" in files) and r.has_test == ("test.csv" in files)
        if "train.csv" in files:
            header = files["train.csv"].decode().splitlines()[0].split(",")
            want = [c for c in ("date", "store_nbr", "family", "sales") if c not in header]
            assert r.missing_columns == want
            n_rows += sum(1 for row in csv.reader(io.StringIO(files["train.csv"].decode())) if row) - 1
    assert intake.scan_csv(spark, data).count() == n_rows


def test_manifest_matches_plain_python(spark):
    import os

    import pandas as pd

    from shelfcast.plans import intake

    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    paths = [p for p in pd.read_parquet(f"{data}/dataset_files.parquet", columns=["path"]).path if p.endswith(".csv")]
    want = {}
    for p in paths:
        folder, name = os.path.split(p)
        low = name.lower()
        role = ("train" if "train" in low else "test" if "test" in low
                else "sample_submission" if ("sample" in low or "submission" in low) else "auxiliary")
        kind = next((k for k in ("stores", "transactions", "oil", "holiday") if k in low), None) \
            if role == "auxiliary" else None
        want[p] = (folder, name, role, kind)
    firsts = {}
    for p, (folder, _, role, kind) in sorted(want.items()):
        firsts.setdefault((folder, role, kind), p)
    got = {r.path: r for r in intake.discover_dataset(spark, data).collect()}
    assert set(got) == set(want)
    for p, (folder, name, role, kind) in want.items():
        g = got[p]
        assert (g.dataset, g.file, g.role, g.aux_kind) == (folder, name, role, kind)
        assert g.chosen == (firsts[(folder, role, kind)] == p)


def test_knowledge_json_must_be_valid_json(spark, tmp_path):
    # Made-up files: single quotes and NaN are no JSON.
    (tmp_path / "a.json").write_text("[{'doc_id': 1}]")
    (tmp_path / "b.json").write_text('[{"doc_id": 2, "content": NaN}]')
    (tmp_path / "c.json").write_text('[{"doc_id": 3, "content": "x"}]')
    assert [r.doc_id for r in read_knowledge_json(spark, str(tmp_path)).collect()] == [3]


def test_roles_follow_file_names(spark, tmp_path):
    from shelfcast.plans import intake

    # Made-up folder whose files carry other names than train.csv and test.csv.
    files = {"sales_train.csv": b"row,region,units\n1,n,5\n2,s,6\n", "holdout_test.csv": b"row,region\n3,n\n4,n\n",
             "my_submission.csv": b"row,units\n3,0\n4,0\n", "stores.csv": b"region\nn\n"}
    rows = [(f"/d/a/{n}", len(c), dt.datetime(2024, 1, 1), bytearray(c)) for n, c in files.items()]
    spark.createDataFrame(rows, FILES).write.parquet(f"{tmp_path}/dataset_files.parquet")
    got = intake.infer_roles(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert [tuple(r) for r in got] == [("/d/a", "row", "units")]
