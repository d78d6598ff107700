"""Database sources: a SQL query read over JDBC, from a settings object.

Settings follow ``{database: {type, host, port, dbname, user, password,
driver?, url?}, query: {sql, fetch_limit?}}``. PostgreSQL, MySQL and SQL
Server are known; a ``url`` overrides the built one. For parallel reads give
``partition_column`` with bounds and a partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DIALECTS = {
    "postgresql": ("jdbc:postgresql://{host}:{port}/{dbname}", "org.postgresql.Driver"),
    "postgres": ("jdbc:postgresql://{host}:{port}/{dbname}", "org.postgresql.Driver"),
    "mysql": ("jdbc:mysql://{host}:{port}/{dbname}", "com.mysql.cj.jdbc.Driver"),
    "sqlserver": ("jdbc:sqlserver://{host}:{port};databaseName={dbname}", "com.microsoft.sqlserver.jdbc.SQLServerDriver"),
    "mssql": ("jdbc:sqlserver://{host}:{port};databaseName={dbname}", "com.microsoft.sqlserver.jdbc.SQLServerDriver"),
}


def jdbc_options(settings: dict) -> dict:
    """Reader options for the settings; unknown database types raise."""
    db = settings.get("database") or {}
    query = settings.get("query") or {}
    kind = str(db.get("type", "")).lower()
    if db.get("url"):
        url, driver = db["url"], db.get("driver")
    elif kind in DIALECTS:
        pattern, default_driver = DIALECTS[kind]
        url = pattern.format(host=db.get("host"), port=db.get("port"), dbname=db.get("dbname"))
        driver = db.get("driver") or default_driver
    else:
        raise ValueError(f"unsupported database type {db.get('type')!r}")
    sql = query.get("sql")
    if not sql:
        raise ValueError("database settings carry no query.sql")
    limit = query.get("fetch_limit")
    if limit is not None:
        sql = f"SELECT * FROM ({sql}) AS q LIMIT {int(limit)}" if kind not in ("sqlserver", "mssql") else \
            f"SELECT TOP {int(limit)} * FROM ({sql}) AS q"
    opts = {"url": url, "user": db.get("user"), "password": db.get("password")}
    if driver:
        opts["driver"] = driver
    if settings.get("partition_column"):
        opts.update({"dbtable": f"({sql}) AS q", "partitionColumn": settings["partition_column"],
                     "lowerBound": str(settings["lower_bound"]), "upperBound": str(settings["upper_bound"]),
                     "numPartitions": str(settings.get("num_partitions", 8))})
    else:
        opts["query"] = sql
    if settings.get("fetchsize"):
        opts["fetchsize"] = str(settings["fetchsize"])
    return {k: v for k, v in opts.items() if v is not None}


def read_sql(spark: SparkSession, settings: dict) -> DataFrame:
    return spark.read.format("jdbc").options(**jdbc_options(settings)).load()
