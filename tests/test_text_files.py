"""Text deliveries written by hand, one whole and one cut off."""

from starloom.sources.text_files import land_text_files
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType()), T.StructField("day", T.DateType())])


def _deliver(root, file_format, name, text):
    folder = root / file_format / f"source_file={name}" / "delivery=1"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / "part.txt").write_bytes(text.encode())


def test_records_land_as_delivered(spark, tmp_path):
    _deliver(tmp_path, "csv", "a.csv", 'id,note,day\n1,"say ""hi"",\n ok ",2025-01-02\n2,"",\n3,,2025-01-02\nx,"not a number",2025-01-02\n7,5')
    _deliver(tmp_path, "json", "b.json", '{"id":1,"note":"line\\nbreak","day":"2025-01-02"}\n{"id":2,"note":""}\n{"id":3,"no')
    folders = {f: str(tmp_path / f) for f in ("csv", "json")}
    landed = land_text_files(spark, folders, SCHEMA, str(tmp_path / "raw")).collect()
    assert {(r.source_file, r.id, r.note, str(r.day)) for r in landed if r.malformed_text is None} == {
        ("a.csv", 1, 'say "hi",\n ok ', "2025-01-02"), ("a.csv", 2, "", "None"), ("a.csv", 3, None, "2025-01-02"),
        ("b.json", 1, "line\nbreak", "2025-01-02"), ("b.json", 2, "", "None")}
    assert {(r.file_format, r.malformed_text, r.id) for r in landed if r.malformed_text is not None} == {
        ("csv", 'x,"not a number",2025-01-02', None), ("csv", "7,5", None), ("json", '{"id":3,"no', None)}
