"""Access-review jobs over the exported security catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import access
from starloom.session import cut_lineage
from starloom.sources.tables import read_table


def _principals(spark, base_dir):
    return read_table(spark, base_dir, "db_principals").dropDuplicates(["db_name", "principal_id"])


def access_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each database's roles with the guarded statement that recreates them."""
    return access.roles(_principals(spark, base_dir))


def access_role_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct memberships of users and groups with the statement re-adding them."""
    return access.role_members(read_table(spark, base_dir, "role_members"),
                               _principals(spark, base_dir))


def access_permissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct GRANT and DENY statements per database."""
    return access.permission_statements(read_table(spark, base_dir, "db_permissions"),
                                        _principals(spark, base_dir),
                                        read_table(spark, base_dir, "securables"))


def effective_role_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct and inherited role memberships with the shortest chain length."""
    return access.effective_memberships(read_table(spark, base_dir, "role_members"),
                                        _principals(spark, base_dir), cut_lineage)


def effective_permissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Permissions each principal holds directly or through nested roles."""
    principals = _principals(spark, base_dir)
    memberships = access.effective_memberships(read_table(spark, base_dir, "role_members"),
                                               principals, cut_lineage)
    return access.effective_permissions(read_table(spark, base_dir, "db_permissions"),
                                        principals, memberships)


def access_policy_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grants to individuals instead of roles, and individuals who can write to tables."""
    return access.policy_violations(read_table(spark, base_dir, "db_permissions"), _principals(spark, base_dir),
                                    cut_lineage(effective_permissions(spark, base_dir)))


def orphan_role_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Role memberships pointing at principals missing from the same database."""
    return access.orphan_members(read_table(spark, base_dir, "role_members"),
                                 read_table(spark, base_dir, "db_principals"))
