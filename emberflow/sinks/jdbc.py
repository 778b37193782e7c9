"""Keyed upserts into a database table through JDBC: staging table, then one statement.

The staging write is an ordinary parallel ``write.jdbc``; the merge runs once per batch on the
driver. Running the same batch twice leaves the same table, which makes it safe inside
``foreachBatch`` after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def merge_statement(target: str, staging: str, keys: list[str], columns: list[str]) -> str:
    """Standard SQL MERGE: update rows whose key exists, insert the others."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    updates = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys)
    names = ", ".join(columns)
    values = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {updates} "
            f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({values})")


def mysql_statement(target: str, staging: str, keys: list[str], columns: list[str]) -> str:
    """The same for MySQL, which has no MERGE; the target needs a unique index on the keys."""
    names = ", ".join(columns)
    updates = ", ".join(f"{c} = VALUES({c})" for c in [c for c in columns if c not in keys] or keys)
    return f"INSERT INTO {target} ({names}) SELECT {names} FROM {staging} ON DUPLICATE KEY UPDATE {updates}"


def upsert(spark: SparkSession, rows: DataFrame, url: str, table: str, keys: list[str],
           properties: dict[str, str], staging: str | None = None) -> None:
    """Upsert rows (one per key) into ``table``."""
    staging = staging or f"{table}_staging"
    rows.write.mode("overwrite").jdbc(url, staging, properties=properties)
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        statement = mysql_statement if url.startswith("jdbc:mysql:") else merge_statement
        stmt.executeUpdate(statement(table, staging, keys, rows.columns))
        stmt.close()
    finally:
        conn.close()
