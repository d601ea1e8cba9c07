"""Declared lake tables: columns, comments, generated columns, constraints and partitioning.

A spec is rendered once to ``CREATE TABLE … USING parquet PARTITIONED BY …``. Parquet tables accept
``NOT NULL`` but do not enforce it, and know nothing of generated columns, so :func:`complete`
computes generated columns and :func:`guard` checks every rule inside the write's own projection:
a violating row fails its task, the job aborts, and the table is left as it was.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str
    nullable: bool = True
    comment: str | None = None
    generated: str | None = None  # Spark SQL expression computed on write
    max_length: int | None = None  # characters, for VARCHAR columns
    default: str | None = None  # "CURRENT_TIMESTAMP" or a Spark SQL literal, used when omitted


#: The table property that keeps the spec's digest.
DIGEST = "lakestrata.spec"


@dataclass(frozen=True)
class TableSpec:
    layer: str
    name: str
    columns: tuple[ColumnSpec, ...]
    partitioned_by: tuple[str, ...] = ()
    comment: str = ""
    properties: dict[str, str] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def table_order(self) -> list[str]:
        """Column order of the stored table: Spark moves partition columns to the end."""
        data = [c.name for c in self.columns if c.name not in self.partitioned_by]
        return data + list(self.partitioned_by)

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def digest(self) -> str:
        """Stands for the whole spec: types, nullability, defaults, rules, comments, partitions and properties."""
        return hashlib.sha256(repr(self).encode()).hexdigest()

    def ddl(self, qualified_name: str) -> str:
        cols = []
        for c in self.columns:
            text = f"`{c.name}` {c.type}"
            if not c.nullable:
                text += " NOT NULL"
            if c.default:
                text += f" DEFAULT {c.default}"
            if c.comment:
                text += f" COMMENT '{_sql_text(c.comment)}'"
            cols.append(text)
        out = f"CREATE TABLE IF NOT EXISTS {qualified_name} (\n  " + ",\n  ".join(cols) + "\n) USING parquet"
        if self.partitioned_by:
            out += " PARTITIONED BY (" + ", ".join(f"`{p}`" for p in self.partitioned_by) + ")"
        if self.comment:
            out += f" COMMENT '{_sql_text(self.comment)}'"
        props = self.properties | {DIGEST: self.digest}
        if props:
            out += " TBLPROPERTIES (" + ", ".join(
                f"'{_sql_text(k)}' = '{_sql_text(v)}'" for k, v in props.items()) + ")"
        return out


def _sql_text(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def _lake_columns(value: ColumnSpec) -> tuple[ColumnSpec, ...]:
    return (
        ColumnSpec("userId", "INT"),
        ColumnSpec("movieId", "INT"),
        value,
        ColumnSpec("timestamp_event", "INT", comment="Event time, epoch seconds."),
        ColumnSpec("created_datetime", "TIMESTAMP", nullable=False, comment="Load time."),
        ColumnSpec("created_date_year", "INT", nullable=False, generated="YEAR(created_datetime)"),
        ColumnSpec("created_date_month", "INT", nullable=False, generated="MONTH(created_datetime)"),
        ColumnSpec("created_date_day", "INT", nullable=False, generated="DAY(created_datetime)"),
        ColumnSpec("modified_datetime", "TIMESTAMP", comment="Time of the last merge that matched the row."),
    )


LOAD_PARTITIONS = ("created_date_year", "created_date_month")

BRONZE_TAGS = TableSpec(
    layer="bronze",
    name="tags",
    columns=_lake_columns(ColumnSpec("tag", "STRING", comment="Free text a user gave to a movie.")),
    partitioned_by=LOAD_PARTITIONS,
    comment="Tags as loaded, one row per line of a tags file.",
    properties={"description": "Tags as loaded, one row per line of a tags file."},
)

BRONZE_TAGS_STAGING = TableSpec(
    layer="bronze",
    name="tags_staging",
    columns=BRONZE_TAGS.columns,
    partitioned_by=LOAD_PARTITIONS,
    comment="Staging area for changes to bronze tags.",
    properties={"description": "Staging area for changes to bronze tags."},
)

BRONZE_RATINGS = TableSpec(
    layer="bronze",
    name="ratings",
    columns=_lake_columns(ColumnSpec("rating", "FLOAT", comment="Rating on a half-star scale.")),
    partitioned_by=LOAD_PARTITIONS,
    comment="Ratings as loaded, one row per line of a ratings file.",
    properties={"description": "Ratings as loaded, one row per line of a ratings file."},
)

#: Silver and gold rows lie in partitions of whole movies, so a change to some movies rewrites only theirs. Raise the number
#: with the data, so that a partition stays a few gigabytes.
MOVIE_BUCKETS = 32
_MOVIE_BUCKET = ColumnSpec("movie_bucket", "INT", generated=f"pmod(hash(movieId), {MOVIE_BUCKETS})", comment="Partition of the movie.")
_EVENT = (ColumnSpec("timestamp_event", "INT", comment="Event time, epoch seconds."), ColumnSpec("event_time", "TIMESTAMP"))

SILVER_TAGS = TableSpec(
    layer="silver", name="tags", partitioned_by=("movie_bucket",), comment="Complete tags, trimmed, each once.",
    columns=(ColumnSpec("userId", "INT"), ColumnSpec("movieId", "INT"), ColumnSpec("tag", "STRING"), *_EVENT, _MOVIE_BUCKET))

SILVER_RATINGS = TableSpec(
    layer="silver", name="ratings", partitioned_by=("movie_bucket",), comment="The current valid rating of each user and movie.",
    columns=(ColumnSpec("userId", "INT"), ColumnSpec("movieId", "INT"), ColumnSpec("rating", "FLOAT"), *_EVENT,
             ColumnSpec("ratings_seen", "BIGINT"), _MOVIE_BUCKET))

GOLD_MOVIE_STATS = TableSpec(
    layer="gold", name="movie_stats", partitioned_by=("movie_bucket",), comment="Ratings and tags of each movie.",
    columns=(ColumnSpec("movieId", "INT"), ColumnSpec("rating_count", "BIGINT"), ColumnSpec("mean_rating", "DOUBLE"),
             ColumnSpec("tag_count", "BIGINT"), ColumnSpec("tagging_users", "BIGINT"),
             ColumnSpec("refreshed_at", "TIMESTAMP", comment="Time of the last refresh that computed the row anew; null since the full build."),
             _MOVIE_BUCKET))

# Column comments of the lake's layers, given when the schemas are created.
LAYER_COMMENTS = {
    "bronze": "Raw data as it lands, stamped with its load time.",
    "silver": "Refined data: validated, cleaned and deduplicated.",
    "gold": "Aggregated data for reports.",
}


def complete(spec: TableSpec, df: DataFrame, now=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select ``df`` in table order, filling omitted columns from defaults, generation rules or null.

    A default of ``CURRENT_TIMESTAMP`` takes ``now``, the job's clock read once. A generated column
    that the caller supplied is kept, so that :func:`guard` can check it. Columns named in ``keep``
    are carried along after the table's columns.
    """
    present = set(df.columns)
    cols: list[Column] = []
    for name in spec.table_order:
        c = spec.column(name)
        if name in present:
            cols.append(F.col(name).cast(c.type).alias(name))
        elif c.default:
            value = F.lit(now) if c.default.upper() == "CURRENT_TIMESTAMP" and now is not None else F.expr(c.default)
            cols.append(value.cast(c.type).alias(name))
        elif c.generated:
            cols.append(F.expr(c.generated).cast(c.type).alias(name))
        elif c.nullable:
            cols.append(F.lit(None).cast(c.type).alias(name))
        else:
            raise ValueError(f"{spec.layer}.{spec.name}: column {name} is required")
    return df.select(*cols, *[F.col(k) for k in keep])


def violations(spec: TableSpec) -> list[tuple[str, Column]]:
    """One named condition per rule of the spec, true on a row that breaks it."""
    rules: list[tuple[str, Column]] = []
    for c in spec.columns:
        if not c.nullable:
            rules.append((f"{c.name}_null", F.col(c.name).isNull()))
        if c.generated:
            rules.append((f"{c.name}_generated",
                          ~F.col(c.name).eqNullSafe(F.expr(c.generated).cast(c.type))))
        if c.max_length is not None:
            rules.append((f"{c.name}_too_long", F.char_length(c.name) > c.max_length))
    return rules


def guard(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Fail the write on the first row that breaks a rule; rows pass through unchanged.

    The check runs inside the writing stage, so validation costs no extra pass over the data.
    """
    rules = violations(spec)
    if not rules:
        return df
    first = rules[0][1]
    bad = F.when(first, F.lit(rules[0][0]))
    for name, cond in rules[1:]:
        bad = bad.when(cond, F.lit(name))
    check = F.when(bad.isNotNull(), F.raise_error(
        F.concat(F.lit(f"write to {spec.layer}.{spec.name} rejected: rule "), bad)))
    # The check is folded into the first column so the optimizer cannot prune it away.
    firstcol = df.columns[0]
    return df.withColumn(firstcol, F.coalesce(check.cast(df.schema[firstcol].dataType), F.col(firstcol)))
