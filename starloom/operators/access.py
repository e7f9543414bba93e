"""Access review over exported security catalogs of many databases.

Every table carries ``db_name`` and every join includes it, so catalogs of
any number of databases are reviewed in one job.  Statements are produced as
text for review; nothing executes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import bracket, n_literal_body

RESERVED_GRANTEES = ("dbo", "guest", "INFORMATION_SCHEMA", "sys")
MEMBER_TYPES = ("S", "U", "G")


def roles(principals: DataFrame) -> DataFrame:
    """Roles (type R) other than ``public`` with a guarded CREATE ROLE."""
    name = F.col("name")
    stmt = F.concat(
        F.lit("IF NOT EXISTS (SELECT 1 FROM sys.database_principals WHERE name = N'"),
        n_literal_body(name), F.lit("')\nCREATE ROLE "), bracket(name), F.lit(";"))
    return principals.where((F.col("type") == "R") & (name != "public")).select(
        "db_name", "principal_id", name.alias("role_name"), stmt.alias("statement"))


def valid_links(members: DataFrame, principals: DataFrame) -> DataFrame:
    """Memberships whose role and member both exist in the same database."""
    p = principals.select("db_name", "principal_id", "name", "type")
    r = p.select("db_name", F.col("principal_id").alias("role_principal_id"),
                 F.col("name").alias("role_name"), F.col("type").alias("role_type"))
    m = p.select("db_name", F.col("principal_id").alias("member_principal_id"),
                 F.col("name").alias("member_name"), F.col("type").alias("member_type"))
    return (members.join(r, ["db_name", "role_principal_id"], "inner")
            .join(m, ["db_name", "member_principal_id"], "inner"))


def role_members(members: DataFrame, principals: DataFrame) -> DataFrame:
    """Direct memberships of users and groups with the statement re-adding them."""
    links = valid_links(members, principals)
    stmt = F.concat(F.lit("ALTER ROLE "), bracket(F.col("role_name")), F.lit(" ADD MEMBER "),
                    bracket(F.col("member_name")), F.lit(";"))
    return links.where((F.col("role_name") != "public")
                       & F.col("member_type").isin(*MEMBER_TYPES)).select(
        "db_name", "role_principal_id", "member_principal_id", "role_name", "member_name",
        "member_type", stmt.alias("alter_statement"))


def orphan_members(members: DataFrame, principals: DataFrame) -> DataFrame:
    """Memberships pointing at principals missing from the same database."""
    ids = principals.select("db_name", "principal_id").distinct()
    r = ids.select("db_name", F.col("principal_id").alias("role_principal_id"),
                   F.lit(True).alias("_r"))
    m = ids.select("db_name", F.col("principal_id").alias("member_principal_id"),
                   F.lit(True).alias("_m"))
    j = members.join(r, ["db_name", "role_principal_id"], "left") \
        .join(m, ["db_name", "member_principal_id"], "left")
    missing = (F.when(F.col("_r").isNull() & F.col("_m").isNull(), F.lit("both"))
               .when(F.col("_r").isNull(), F.lit("role"))
               .when(F.col("_m").isNull(), F.lit("member")))
    return j.select("db_name", "role_principal_id", "member_principal_id",
                    missing.alias("missing")).where(F.col("missing").isNotNull())


def permission_statements(permissions: DataFrame, principals: DataFrame,
                          securables: DataFrame) -> DataFrame:
    """Distinct GRANT / DENY statements per database."""
    sec = securables.select("db_name", "class_desc", "major_id", "minor_id", "schema_id",
                            "name").distinct()
    objects = sec.where(F.col("class_desc") == "OBJECT").select(
        "db_name", "major_id", F.col("schema_id").alias("_obj_schema"),
        F.col("name").alias("_obj_name"))
    schemas = sec.where(F.col("class_desc") == "SCHEMA").select(
        "db_name", F.col("major_id").alias("_sid"), F.col("name").alias("_schema_name"))
    cols = sec.where(F.col("class_desc") == "COLUMN").select(
        "db_name", "major_id", "minor_id", F.col("name").alias("_col_name"))
    grantees = principals.select("db_name", F.col("principal_id").alias("grantee_principal_id"),
                                 F.col("name").alias("_grantee"))

    p = (permissions.where(F.col("grantee_principal_id") > 0)
         .join(grantees, ["db_name", "grantee_principal_id"], "inner")
         .where(~F.col("_grantee").isin(*RESERVED_GRANTEES))
         .join(objects, ["db_name", "major_id"], "left")
         .join(cols, ["db_name", "major_id", "minor_id"], "left"))
    obj_schema = schemas.select("db_name", F.col("_sid").alias("_obj_schema"),
                                F.col("_schema_name").alias("_obj_schema_name"))
    p = p.join(obj_schema, ["db_name", "_obj_schema"], "left") \
        .join(schemas.select("db_name", F.col("_sid").alias("major_id"), "_schema_name"),
              ["db_name", "major_id"], "left")

    cls = F.col("class_desc")
    object_target = F.concat(
        bracket(F.col("_obj_schema_name")), F.lit("."), bracket(F.col("_obj_name")),
        F.when(F.col("minor_id") == 0, F.lit(""))
        .otherwise(F.concat(F.lit("("), bracket(F.col("_col_name")), F.lit(")"))))
    target = (F.when(cls == "OBJECT_OR_COLUMN", object_target)
              .when(cls == "SCHEMA", F.concat(F.lit("SCHEMA::"), bracket(F.col("_schema_name"))))
              .when(cls == "DATABASE", F.concat(F.lit("DATABASE::"), bracket(F.col("db_name"))))
              .otherwise(F.concat(cls, F.lit("::"), F.col("major_id").cast("string"))))
    state = F.col("state")
    verb = (F.when(state == "G", F.lit("GRANT ")).when(state == "D", F.lit("DENY "))
            .when(state == "W", F.lit("GRANT ")))
    option = F.when(state == "W", F.lit(" WITH GRANT OPTION")).otherwise(F.lit(""))
    stmt = F.concat(verb, F.col("permission_name"), F.lit(" ON "), target, F.lit(" TO "),
                    bracket(F.col("_grantee")), option, F.lit(";"))
    return p.select("db_name", stmt.alias("statement")).distinct()


def role_closure(members: DataFrame, principals: DataFrame, checkpoint) -> DataFrame:
    """Direct and inherited memberships with the shortest chain length.

    Breadth-first: layer ``d+1`` joins the pairs first found at layer ``d``
    with the direct links of their roles; pairs already known are dropped,
    so each pair keeps its smallest depth and cycles end the search.  Each
    layer is checkpointed so the plan does not grow with the depth.
    """
    links = valid_links(members, principals).select(
        "db_name", "member_principal_id", "role_principal_id").distinct()
    links = checkpoint(links)
    frontier = links.where(F.col("member_principal_id") != F.col("role_principal_id")) \
        .withColumn("depth", F.lit(1))
    known = checkpoint(frontier)
    frontier = known
    depth = 1
    while True:
        step = (frontier.select("db_name", "member_principal_id",
                                F.col("role_principal_id").alias("_via"))
                .join(links.select("db_name", F.col("member_principal_id").alias("_via"),
                                   "role_principal_id"), ["db_name", "_via"], "inner")
                .select("db_name", "member_principal_id", "role_principal_id")
                .where(F.col("member_principal_id") != F.col("role_principal_id"))
                .distinct()
                .join(known, ["db_name", "member_principal_id", "role_principal_id"], "left_anti")
                .withColumn("depth", F.lit(depth + 1)))
        step = checkpoint(step)
        if step.isEmpty():
            break
        known = checkpoint(known.unionByName(step))
        frontier = step
        depth += 1
    return known


def effective_memberships(members: DataFrame, principals: DataFrame, checkpoint) -> DataFrame:
    closure = role_closure(members, principals, checkpoint)
    p = principals.select("db_name", "principal_id", "name", "type")
    return (closure
            .join(p.select("db_name", F.col("principal_id").alias("member_principal_id"),
                           F.col("name").alias("member_name"), F.col("type").alias("member_type")),
                  ["db_name", "member_principal_id"], "inner")
            .join(p.select("db_name", F.col("principal_id").alias("role_principal_id"),
                           F.col("name").alias("role_name")),
                  ["db_name", "role_principal_id"], "inner")
            .select("db_name", "member_principal_id", "role_principal_id", "member_name",
                    "member_type", "role_name", F.col("depth").cast("int")))


def effective_permissions(permissions: DataFrame, principals: DataFrame,
                          memberships: DataFrame) -> DataFrame:
    """Permissions per principal, granted directly (via 0) or through roles."""
    p = principals.select("db_name", F.col("principal_id"), F.col("name").alias("principal_name"),
                          F.col("type").alias("principal_type"))
    grants = permissions.select("db_name", F.col("grantee_principal_id").alias("grantee"),
                                "state", "permission_name", "class_desc", "major_id",
                                "minor_id").distinct() \
        .join(p.select("db_name", F.col("principal_id").alias("grantee")), ["db_name", "grantee"],
              "left_semi")
    routes = p.select("db_name", "principal_id", F.col("principal_id").alias("grantee"),
                      F.lit(0).alias("via")).unionByName(
        memberships.select("db_name", F.col("member_principal_id").alias("principal_id"),
                           F.col("role_principal_id").alias("grantee"), F.col("depth").alias("via")))
    key = ["db_name", "principal_id", "state", "permission_name", "class_desc", "major_id",
           "minor_id"]
    return (routes.join(grants, ["db_name", "grantee"], "inner")
            .groupBy(*key).agg(F.min("via").cast("int").alias("via"))
            .join(p, ["db_name", "principal_id"], "inner")
            .select("db_name", "principal_id", "principal_name", "principal_type", "state",
                    "permission_name", "class_desc", "major_id", "minor_id", "via"))


INDIVIDUAL_TYPES = ("S", "U")
BUILT_IN_NAMES = ("dbo", "guest", "INFORMATION_SCHEMA", "sys")
WRITE_PERMISSIONS = ("INSERT", "UPDATE", "DELETE")
GRANTED = ("G", "W")


def policy_violations(permissions: DataFrame, principals: DataFrame, effective: DataFrame) -> DataFrame:
    """Where individuals hold what only roles should hold, or may write to tables.

    ``individual_grant``: a permission is granted to a person's own login.
    ``direct_write``: a person may insert, update or delete, directly or through
    roles, and no denial cancels it for the same object.  ``effective`` is the
    result of ``effective_permissions``; ``via`` is the shortest chain of roles.
    """
    people = principals.where(F.col("type").isin(*INDIVIDUAL_TYPES) & (F.col("principal_id") > 0)
                              & ~F.col("name").isin(*BUILT_IN_NAMES)).select(
        "db_name", "principal_id", F.col("name").alias("principal_name")).dropDuplicates(["db_name", "principal_id"])
    what = ["permission_name", "class_desc", "major_id", "minor_id"]
    granted = F.col("state").isin(*GRANTED)
    own = permissions.where(granted).select(
        "db_name", F.col("grantee_principal_id").alias("principal_id"), *what, F.lit("individual_grant").alias("rule"), F.lit(0).alias("via")).distinct()
    writes = effective.where(F.col("permission_name").isin(*WRITE_PERMISSIONS)).groupBy("db_name", "principal_id", *what).agg(
        F.min(F.when(granted, F.col("via"))).alias("via"), F.max(F.col("state") == "D").alias("denied"))
    direct = writes.where(F.col("via").isNotNull() & ~F.col("denied")).select("db_name", "principal_id", *what, F.lit("direct_write").alias("rule"), "via")
    return own.unionByName(direct).join(people, ["db_name", "principal_id"]).select(
        "db_name", "principal_id", "principal_name", "rule", *what, F.col("via").cast("int").alias("via"))
