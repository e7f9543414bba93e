"""Files are known by their bytes, whatever their names."""

import hashlib

from starloom.sources.file_hashes import land_checked_files


def test_changed_and_copied_files_stay_out(spark, tmp_path):
    drop = tmp_path / "drop"
    drop.mkdir()
    contents = {"a.txt": b"one\n", "b.txt": b"one\n", "c.txt": b"changed", "d.txt": b"x", "e.bin": b"\x00\xff"}
    for name, data in contents.items():
        (drop / name).write_bytes(data)
    sha = lambda data: hashlib.sha256(data).hexdigest()
    declared = spark.createDataFrame([("a.txt", sha(b"one\n").upper()), ("c.txt", sha(b"sent")), ("d.txt", sha(b"x")), ("lost.txt", sha(b""))],
                                     "file_name string, declared_sha256 string")
    checked = land_checked_files(spark, str(drop), declared, str(tmp_path / "log"), str(tmp_path / "raw"))
    found = {r.file_name: (r.byte_count, r.sha256_hex, r.tampered, r.replayed, r.unverified) for r in checked.collect()}
    flags = {"a.txt": (False, False, False), "b.txt": (False, True, True), "c.txt": (True, False, False), "d.txt": (False, False, False), "e.bin": (False, False, True)}
    assert found == {name: (len(data), sha(data), *flags[name]) for name, data in contents.items()}
    assert spark.read.parquet(str(tmp_path / "log")).count() == 5
    landed = {r.file_name: bytes(r.content) for r in spark.read.parquet(str(tmp_path / "raw")).collect()}
    assert landed == {name: contents[name] for name in ("a.txt", "d.txt", "e.bin")}
