"""Small hand-traced cases built in the test itself."""

from datetime import datetime

from pyspark.sql import functions as F

from starloom.functions.hashing import change_hash, hmac_sha256_hex
from starloom.operators import access, audit


def test_hash_vectors_plain_and_escaped(spark):
    rows = [("a", "1"), ("a", ""), ("a", None), (None, "a"), ("a|b", "c"), ("a", "b|c")]
    df = spark.createDataFrame(rows, "x string, y string")
    out = df.select(change_hash(["x", "y"], escaped=False).alias("p"),
                    change_hash(["x", "y"]).alias("e")).collect()
    plain = [r["p"] for r in out]
    escaped = [r["e"] for r in out]
    assert plain[0] == "df4504ce92500fe8a20fb37090e36afa9053480c3e8dde4f4ae3fab4f5d8b1d7"
    assert plain[1] == "c683fc436ca8cee41e4050cb9ff9b7b1240944b5cab234ad082d69870803eacd"
    assert plain[2] == plain[3] == \
        "ca978112ca1bbdcafac231b39a23dc4da786eff8147c4e72b9807785afee48bb"
    assert plain[4] == plain[5] == \
        "a52dd81bfd5e4e66d96b9f598382f6cbf8c5c3897654e6ae9055e03620fcf38e"
    assert escaped[0] == plain[0]
    assert len(set(escaped[2:4])) == 2 and len(set(escaped[4:6])) == 2


def test_hmac_matches_python(spark):
    import hashlib
    import hmac
    secret = "s3cret-made-up-for-the-test"
    df = spark.createDataFrame([("owner@example.test",)], "m string")
    got = df.select(hmac_sha256_hex(F.col("m"), secret)).first()[0]
    want = hmac.new(secret.encode(), b"owner@example.test", hashlib.sha256).hexdigest()
    assert got == want
    long_secret = "k" * 100
    got = df.select(hmac_sha256_hex(F.col("m"), long_secret)).first()[0]
    assert got == hmac.new(long_secret.encode(), b"owner@example.test", hashlib.sha256).hexdigest()


def test_error_message_format(spark):
    schema = ("failure_id bigint, execution_guid string, started_at timestamp_ntz, "
              "failed_at timestamp_ntz, error_number int, error_severity int, error_state int, "
              "error_line int, error_procedure string, object_name string, error_message string, "
              "db_name string, application_name string, packagename string, user_name string, "
              "server_name string, spid string")
    row = (1, None, datetime(2025, 1, 1, 0, 0, 0, 900000), datetime(2025, 1, 1, 0, 0, 1, 100000),
           None, None, None, None, None, "load_dim", "boom", "dw", "app", "pkg", "u", "srv", "7")
    out = audit.error_log(spark.createDataFrame([row], schema)).first()
    assert out["error_message"] == \
        "Error: -1 Severity: -1 State: -1 Line: -1 Procedure: load_dim MSG: boom"
    assert out["error_id"] == 100000 and out["seconds_ran"] == 1


def _catalog(spark):
    # A made-up security catalog for one database.
    principals = spark.createDataFrame(
        [("dw", 0, "public", "R"), ("dw", 1, "dbo", "S"), ("dw", 5, "analyst", "R"),
         ("dw", 6, "loader", "R"), ("dw", 7, "svc", "S"), ("dw", 8, "team]a", "G")],
        "db_name string, principal_id int, name string, type string")
    members = spark.createDataFrame([("dw", 5, 8), ("dw", 6, 7), ("dw", 5, 6)],
                                    "db_name string, role_principal_id int, member_principal_id int")
    securables = spark.createDataFrame(
        [("dw", "SCHEMA", 1, 0, 1, "dbo"), ("dw", "OBJECT", 100, 0, 1, "dim"),
         ("dw", "COLUMN", 100, 2, 1, "name")],
        "db_name string, class_desc string, major_id int, minor_id int, schema_id int, "
        "name string")
    perms = spark.createDataFrame(
        [("dw", 5, "G", "SELECT", "OBJECT_OR_COLUMN", 100, 0, 1),
         ("dw", 8, "D", "SELECT", "OBJECT_OR_COLUMN", 100, 2, 1),
         ("dw", 6, "W", "EXECUTE", "SCHEMA", 1, 0, 1),
         ("dw", 7, "G", "CONNECT", "DATABASE", 0, 0, 1),
         ("dw", 6, "G", "REFERENCES", "TYPE", 257, 0, 1),
         ("dw", 1, "G", "SELECT", "DATABASE", 0, 0, 1),
         ("dw", 0, "G", "SELECT", "DATABASE", 0, 0, 1)],
        "db_name string, grantee_principal_id int, state string, permission_name string, "
        "class_desc string, major_id int, minor_id int, grantor_principal_id int")
    return principals, members, securables, perms


def test_access_review_statements(spark):
    principals, members, securables, perms = _catalog(spark)
    roles = {r["role_name"]: r["statement"] for r in access.roles(principals).collect()}
    assert set(roles) == {"analyst", "loader"}
    assert roles["analyst"] == ("IF NOT EXISTS (SELECT 1 FROM sys.database_principals WHERE "
                                "name = N'analyst')\nCREATE ROLE [analyst];")
    links = {(r["role_principal_id"], r["member_principal_id"]): r["alter_statement"]
             for r in access.role_members(members, principals).collect()}
    assert links == {(5, 8): "ALTER ROLE [analyst] ADD MEMBER [team]]a];",
                     (6, 7): "ALTER ROLE [loader] ADD MEMBER [svc];"}
    stmts = {r["statement"] for r in
             access.permission_statements(perms, principals, securables).collect()}
    assert stmts == {
        "GRANT SELECT ON [dbo].[dim] TO [analyst];",
        "DENY SELECT ON [dbo].[dim]([name]) TO [team]]a];",
        "GRANT EXECUTE ON SCHEMA::[dbo] TO [loader] WITH GRANT OPTION;",
        "GRANT CONNECT ON DATABASE::[dw] TO [svc];",
        "GRANT REFERENCES ON TYPE::257 TO [loader];",
    }


def test_nested_roles_and_effective_permissions(spark):
    principals, members, _, perms = _catalog(spark)
    closure = access.effective_memberships(members, principals, lambda df: df.cache())
    got = {(r["member_principal_id"], r["role_principal_id"]): r["depth"]
           for r in closure.collect()}
    assert got == {(8, 5): 1, (7, 6): 1, (6, 5): 1, (7, 5): 2}
    eff = access.effective_permissions(perms, principals, closure)
    svc = {(r["permission_name"], r["via"]) for r in eff.where("principal_id = 7").collect()}
    assert ("EXECUTE", 1) in svc and ("SELECT", 2) in svc and ("CONNECT", 0) in svc
