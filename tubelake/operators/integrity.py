"""Integrity audits of the stored tables: orphans and relational column limits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tubelake import schemas


def warehouse_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored children whose non-null parent key is not a stored parent."""
    parts = []
    for child, (_schema, key, fk) in schemas.WAREHOUSE_TABLES.items():
        if fk is None:
            continue
        fk_col, parent = fk
        parent_key = schemas.WAREHOUSE_TABLES[parent][1]
        parents = tables[parent].select(F.col(parent_key).alias(fk_col))
        parts.append(
            tables[child].select(key, fk_col).where(F.col(fk_col).isNotNull())
            .join(parents, fk_col, "left_anti")
            .select(F.lit(child).alias("table_name"), F.col(key).alias("key_value"),
                    F.col(fk_col).alias("parent_key")))
    return reduce(DataFrame.unionByName, parts)


WAREHOUSE_ORPHANS_SQL = """
SELECT 'playlists' AS table_name, playlist_id AS key_value, channel_id AS parent_key FROM playlists
WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT channel_id FROM channels WHERE channel_id IS NOT NULL)
UNION ALL
SELECT 'videos', video_id, channel_id FROM videos
WHERE channel_id IS NOT NULL AND channel_id NOT IN (SELECT channel_id FROM channels WHERE channel_id IS NOT NULL)
UNION ALL
SELECT 'video_comments', comment_id, video_id FROM video_comments
WHERE video_id IS NOT NULL AND video_id NOT IN (SELECT video_id FROM videos WHERE video_id IS NOT NULL)"""


def limit_problems(df: DataFrame, schema: T.StructType) -> list:
    """(column, problem) checks a relational copy with the original types would fail."""
    checks = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.LongType):
            bad = (c < schemas.INT_MIN) | (c > schemas.INT_MAX)
            checks.append((field.name, "int_range", bad))
        elif isinstance(field.dataType, T.StringType):
            if field.name in schemas.LONG_TEXT_COLUMNS:
                checks.append((field.name, "byte_length",
                               F.octet_length(c) > schemas.TEXT_BYTES))
            else:
                checks.append((field.name, "char_length",
                               F.char_length(c) > schemas.VARCHAR_CHARS))
    return checks


def check_column_limits(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per stored value outside the original column limits.

    Each table is scanned once: every check becomes an optional struct in an
    array that is filtered and exploded, so there is no union per column.
    """
    parts = []
    for name, (schema, key, _fk) in schemas.WAREHOUSE_TABLES.items():
        checks = limit_problems(tables[name], schema)
        found = F.filter(
            F.array(*[F.when(bad, F.struct(F.lit(col).alias("column_name"),
                                           F.lit(problem).alias("problem")))
                      for col, problem, bad in checks]),
            lambda x: x.isNotNull())
        parts.append(
            tables[name].select(F.col(key).cast("string").alias("key_value"),
                                F.explode(found).alias("p"))
            .select(F.lit(name).alias("table_name"), "key_value",
                    "p.column_name", "p.problem"))
    return reduce(DataFrame.unionByName, parts)


def _limits_sql() -> str:
    parts = []
    for name, (schema, key, _fk) in schemas.WAREHOUSE_TABLES.items():
        for field in schema.fields:
            if isinstance(field.dataType, T.LongType):
                cond, problem = (f"{field.name} < {schemas.INT_MIN} OR "
                                 f"{field.name} > {schemas.INT_MAX}", "int_range")
            elif field.name in schemas.LONG_TEXT_COLUMNS:
                cond, problem = f"octet_length(encode({field.name})) > {schemas.TEXT_BYTES}", "byte_length"
            elif isinstance(field.dataType, T.StringType):
                cond, problem = f"length({field.name}) > {schemas.VARCHAR_CHARS}", "char_length"
            else:
                continue
            parts.append(f"SELECT '{name}' AS table_name, CAST({key} AS VARCHAR) AS key_value, "
                         f"'{field.name}' AS column_name, '{problem}' AS problem "
                         f"FROM {name} WHERE {cond}")
    return "\nUNION ALL\n".join(parts)


CHECK_COLUMN_LIMITS_SQL = _limits_sql()
