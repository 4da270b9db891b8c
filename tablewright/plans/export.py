"""Writing results and whole tables to an external relational database.

Each partition opens one DB-API connection and runs its statements in batches; a failed
batch is retried row by row so one bad row does not stop the rest. Updates by key, and
inserts that pass over a stored key, can be repeated, so a retried Spark task changes
nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators import quality as q
from tablewright.operators.ratings import enrich_title_ratings
from tablewright.operators.sinks import write_partitions_to_database
from tablewright.session import materialize

INSERT_ONCE_SQL = "INSERT INTO {table} ({columns}) VALUES ({values}) ON CONFLICT ({key}) DO NOTHING"
UPDATE_RATING_SQL = "UPDATE {table} SET movielens_rating = ? WHERE title_id = ?"


def export_title_ratings(
    rating_lines: DataFrame,
    link_lines: DataFrame,
    title_ratings: DataFrame,
    connect: Callable[[], object],
    reject_dir: str,
    table: str = "title_ratings",
    statement: str = UPDATE_RATING_SQL,
    batch_size: int = 1000,
) -> DataFrame:
    """Set each reached title's new mean rating in the database table; returns the
    ``(title_id, movielens_rating)`` updates that were sent. Those that the database refused
    are in ``reject_dir`` with its message.

    ``connect`` must be a picklable function returning a DB-API connection (it runs on
    the executors); ``statement`` takes the rating then the title id as parameters.
    """
    means = enrich_title_ratings(rating_lines, link_lines, title_ratings)["means"]
    updates = materialize(means.select("title_id", F.col("mean").alias("movielens_rating")))
    write_partitions_to_database(
        updates, connect, statement.format(table=table), ["movielens_rating", "title_id"], reject_dir, batch_size
    )
    return updates


def export_tables(
    tables: Mapping[str, DataFrame],
    specs: Sequence[q.TableSpec],
    connect: Callable[[], object],
    reject_dir: str,
    refused_by: type[Exception] | tuple[type[Exception], ...],
    statement: str = INSERT_ONCE_SQL,
) -> DataFrame:
    """Insert whole tables into a database that enforces their rules, and return the refused
    rows as ``table_name, row_id, reason``.

    ``specs`` lists parents before children. The database decides about every row: a refused
    row stops no other, and a child of a refused parent is refused in its turn. The reason is
    ``too_long`` if a text exceeds its declared length, otherwise ``orphan``. Keys must be
    unique within a table; a row whose key is stored already is passed over, so the export
    can be repeated, in part or whole. ``connect`` must return a connection that enforces
    foreign keys and ``refused_by`` name the driver's errors for broken rules.
    """
    refused = []
    for spec in specs:
        sql = statement.format(
            table=spec.name, columns=", ".join(spec.column_names), values=", ".join("?" * len(spec.columns)), key=", ".join(spec.key)
        )
        # The rows must be in the database before the next table's are offered.
        rows = write_partitions_to_database(
            tables[spec.name], connect, sql, spec.column_names, os.path.join(reject_dir, spec.name), refused_by=refused_by
        )
        reason = F.when(q.too_long(spec), F.lit("too_long")).otherwise(F.lit("orphan"))
        refused.append(rows.select(F.lit(spec.name).alias("table_name"), F.col(spec.key[0]).alias("row_id"), reason.alias("reason")))
    return reduce(DataFrame.unionByName, refused)
