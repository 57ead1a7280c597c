"""Governance: role grants, row policies, masking, credential hashing, guarded deletes.

These produce filtered, masked or audited datasets; they are not a security
boundary, since anyone who can read the underlying files can bypass them.

Grants and policies are small, fixed rule sets, so they are compiled into
Column expressions rather than joined: labelling a billion-row access log is
then a projection with no shuffle at all.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataward.operators.relational import attach_scalar
from dataward.session import new_run_dir

# A rule table larger than this is not a grant list; refuse to inline it.
MAX_GRANTS = 10_000


@dataclass(frozen=True)
class Grant:
    """``role`` may perform ``actions`` (upper case; None = any) on ``table`` (None = any)."""

    role: str
    table: str | None = None
    actions: tuple | None = None


# The fixed grants of the invoice database.
DEFAULT_GRANTS = (
    Grant("superuser"),
    Grant("app_admin", "invoices"),
    Grant("app_user", "invoices", ("SELECT", "INSERT")),
    Grant("analyst", None, ("SELECT",)),
    Grant("data_entry", None, ("SELECT", "INSERT")),
)


def grants_from_table(df: DataFrame) -> list[Grant]:
    """Read grants given as data (``role, table_name, action``; NULL or ``*``
    meaning any). The table is a policy, bounded in size, and checked."""
    rows = df.limit(MAX_GRANTS + 1).collect()
    if len(rows) > MAX_GRANTS:
        raise ValueError(f"more than {MAX_GRANTS} grant rows")
    grouped: dict[tuple, set | None] = {}
    for r in rows:
        key = (r["role"], None if r["table_name"] in (None, "*") else r["table_name"])
        action = None if r["action"] in (None, "*") else r["action"].upper()
        if action is None or grouped.get(key, set()) is None:
            grouped[key] = None
        else:
            grouped.setdefault(key, set()).add(action)
    return [Grant(role, table, None if acts is None else tuple(sorted(acts))) for (role, table), acts in grouped.items()]


def is_allowed(role: Column, table: Column, action: Column, grants=DEFAULT_GRANTS) -> Column:
    """Whether a request is granted. Roles and tables compare exactly, actions
    ignoring case; a NULL role, table or action is denied. Never NULL."""
    allowed = F.lit(False)
    for g in grants:
        cond = (role == F.lit(g.role)) & table.isNotNull() & action.isNotNull()
        if g.table is not None:
            cond = cond & (table == F.lit(g.table))
        if g.actions is not None:
            cond = cond & F.upper(action).isin(list(g.actions))
        allowed = allowed | F.coalesce(cond, F.lit(False))
    return allowed


@dataclass(frozen=True)
class Principal:
    """Who is asking: a role and, for tenant roles, the tenant's customer id."""

    role: str | None
    tenant_id: int | None = None


ALL_ROWS_ROLES = ("app_admin", "superuser")
TENANT_ROLE = "app_user"


def apply_row_policy(df: DataFrame, principal: Principal, tenant_column: str = "customer_id") -> DataFrame:
    """Rows ``principal`` may see: all for the admin roles, the tenant's own
    rows for the tenant role (none when its tenant is unset), none otherwise.

    The principal's value is compared with the bare column, so the filter is
    pushed down to the scan.
    """
    if principal.role in ALL_ROWS_ROLES:
        return df
    if principal.role == TENANT_ROLE and principal.tenant_id is not None:
        return df.where(F.col(tenant_column) == F.lit(principal.tenant_id))
    return df.where(F.lit(False))


def secure_view(
    spark, df: DataFrame, name: str, columns: list[str], principal: Principal | None = None, tenant_column: str = "customer_id"
) -> DataFrame:
    """Publish a narrow view of ``df`` under ``name``: the row policy of
    ``principal`` first (when given), then only ``columns``, so the hidden
    columns (the tenant id among them) never reach the view's readers."""
    rows = apply_row_policy(df, principal, tenant_column) if principal is not None else df
    view = rows.select(*columns)
    view.createOrReplaceTempView(name)
    return spark.table(name)


def visible_counts(requests: DataFrame, rows: DataFrame, tenant_column: str = "customer_id") -> DataFrame:
    """Attach ``visible_rows`` to ``requests`` (with ``role``, ``tenant_id``):
    how many of ``rows`` each requesting principal may see.

    ``rows`` are counted per tenant once. The counts are joined on the tenant
    id, and their sum, for admin roles, is a single row attached by broadcast.
    """
    path = new_run_dir(rows.sparkSession, "tenant_counts")
    rows.groupBy(F.col(tenant_column).alias("tenant_id")).agg(F.count(F.lit(1)).alias("_own")).write.parquet(path)
    per_tenant = rows.sparkSession.read.parquet(path)
    total = per_tenant.agg(F.coalesce(F.sum("_own"), F.lit(0)).alias("_all"))
    joined = attach_scalar(requests.join(per_tenant, "tenant_id", "left"), total)
    role = F.col("role")
    visible = (
        F.when(role.isin(list(ALL_ROWS_ROLES)), F.col("_all"))
        .when((role == TENANT_ROLE) & F.col("tenant_id").isNotNull(), F.coalesce("_own", F.lit(0)))
        .otherwise(F.lit(0))
    )
    return joined.withColumn("visible_rows", visible.cast("long")).drop("_own", "_all")


def mask_prefix(c: Column, keep: int = 4, mask: str = "****") -> Column:
    """The first ``keep`` characters and then exactly ``mask``, whatever the
    length; NULL stays NULL."""
    return F.when(c.isNotNull(), F.concat(F.substr(c, F.lit(1), F.lit(keep)), F.lit(mask)))


# -- credential hashing ----------------------------------------------------------

HASH_ITERATIONS = 10_000


def _pbkdf2(secret: str | None, salt: bytes, iterations: int) -> str | None:
    if secret is None:
        return None
    digest = hashlib.pbkdf2_hmac("sha256", secret.encode("utf-8"), salt, iterations)
    return f"pbkdf2_sha256${iterations}${salt.hex()}${digest.hex()}"


def verify_secret(secret: str, stored: str) -> bool:
    """Check ``secret`` against a stored ``pbkdf2_sha256$iter$salt$digest``."""
    algorithm, iterations, salt, digest = stored.split("$")
    expected = hashlib.pbkdf2_hmac("sha256", secret.encode("utf-8"), bytes.fromhex(salt), int(iterations))
    return algorithm == "pbkdf2_sha256" and expected.hex() == digest


def hash_credentials(
    df: DataFrame,
    secret: Column,
    out: str,
    salt: Column | None = None,
    iterations: int = HASH_ITERATIONS,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: a slow, salted PBKDF2-SHA256 hash of ``secret`` per row.

    The hash is deliberately expensive, so it runs as an Arrow-batched pandas
    UDF, and the rows are first spread round-robin over at least as many
    partitions as the cluster has cores (``partitions`` overrides), so a small
    table coalesced into one task still hashes on every executor. Without a
    ``salt`` column each row draws a random 16-byte salt; the result is then
    not reproducible and should be written once. Algorithm, cost and salt are
    stored with the digest.
    """
    spark = df.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    df = df.repartition(n)

    @F.pandas_udf("string")
    def with_salt(secrets: pd.Series, salts: pd.Series) -> pd.Series:
        return pd.Series([_pbkdf2(s, bytes.fromhex(t), iterations) for s, t in zip(secrets, salts)])

    @F.pandas_udf("string")
    def random_salt(secrets: pd.Series) -> pd.Series:
        return pd.Series([_pbkdf2(s, os.urandom(16), iterations) for s in secrets])

    if salt is not None:
        return df.withColumn(out, with_salt(secret, salt))
    return df.withColumn(out, random_salt.asNondeterministic()(secret))


# -- deletes and lookups -----------------------------------------------------------

REFUSED_EVENT = "YETKİSİZ_SİLME_GİRİŞİMİ"
REFUSED_MESSAGE = "Kullanıcı fatura silmeye çalıştı. Hedef Fatura No: "


def guarded_delete(rows: DataFrame, requests: DataFrame, key: str, admin_role: str = "app_admin") -> tuple[DataFrame, DataFrame]:
    """Apply delete ``requests`` (``request_id, role, logged_at, <key>``).

    The admin role's requests delete every row with the requested key; any
    other (or NULL) role is refused and deletes nothing. Returns the kept rows
    and one audit row per refused request that names an existing key.
    """
    is_admin = F.coalesce(F.col("role") == admin_role, F.lit(False))
    deleted = requests.where(is_admin).select(key).where(F.col(key).isNotNull()).distinct()
    kept = rows.join(deleted, key, "left_anti")
    existing = rows.select(key).distinct()
    audit = (
        requests.where(~is_admin)
        .join(existing, key, "left_semi")
        .select(
            "request_id",
            F.col("role").alias("user_name"),
            F.col("logged_at").alias("event_time"),
            F.lit(REFUSED_EVENT).alias("event_type"),
            F.concat(F.lit(REFUSED_MESSAGE), F.col(key)).alias("message"),
        )
    )
    return kept, audit


def lookup(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value``; the value is bound as a literal
    and never read as SQL, so injected text simply matches nothing."""
    return df.where(F.col(column) == F.lit(value))


def lookup_sql(spark, view: str, column: str, value) -> DataFrame:
    """The same lookup through Spark SQL: ``value`` travels as a named
    parameter marker, so it is never spliced into the statement text."""
    return spark.sql(f"SELECT * FROM {view} WHERE `{column}` = :value", args={"value": value})


def lookup_counts(requests: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """``matched`` per request: how many ``rows`` have ``column`` equal to the
    request's value (compared as a value, exactly)."""
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("matched"))
    return requests.join(counts, column, "left").withColumn("matched", F.coalesce("matched", F.lit(0)).cast("long"))
