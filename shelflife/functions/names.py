"""Key columns and helpers for parsing and normalizing table, shard and wildcard names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

JOB_KEY = ["job_project", "job_id"]
DATASET_KEY = ["project_id", "dataset_id"]
TABLE_KEY = [*DATASET_KEY, "table_id"]
COLUMN_KEY = [*TABLE_KEY, "column_name"]

# Suffixes stripped to group shards under one table name; the log and catalog use different rules.
LOG_SHARD_SUFFIX = r"(?s)_[0-9].*|_\*"
CATALOG_SHARD_SUFFIX = r"_[0-9]{8}"

DAILY_SHARD = r"(?s)\A(.*)_((?:19|2[0-9])[0-9]{6})\z"

# Catalog type codes and their report labels.
TABLE, VIEW, EXTERNAL = 1, 2, 3
TYPE_LABELS = {TABLE: "table", VIEW: "view", EXTERNAL: "External"}


def _name_parts(table: Column | None) -> list[Column]:
    return [F.col(part) if table is None else table[part] for part in TABLE_KEY]


def full_name(table: Column | None = None) -> Column:
    """Build ``project.dataset.table`` from a struct or the row's columns; null if any part is null."""
    project, dataset, name = _name_parts(table)
    return F.concat(project, F.lit("."), dataset, F.lit("."), name)


def split_full_name(qualified_name: Column | str) -> list[Column]:
    """Split a ``full_name`` into its three parts; only the project may contain dots."""
    pattern = r"(?s)\A(.*)\.([^.]*)\.([^.]*)\z"
    return [
        F.regexp_extract(qualified_name, pattern, n).alias(part)
        for n, part in enumerate(TABLE_KEY, 1)
    ]


def is_fully_qualified(table: Column | None = None) -> Column:
    """Check that all three name parts are non-null in a struct or the row's columns."""
    project, dataset, name = _name_parts(table)
    return project.isNotNull() & dataset.isNotNull() & name.isNotNull()


def normalize_log_name(table_id: Column | str) -> Column:
    """Truncate a logged table name at its first ``_<digit>`` and remove any ``_*``."""
    return F.regexp_replace(table_id, LOG_SHARD_SUFFIX, "")


def normalize_catalog_name(name: Column | str) -> Column:
    """Remove every ``_<eight digits>`` from a catalog name."""
    return F.regexp_replace(name, CATALOG_SHARD_SUFFIX, "")


def shard_base_name(table_id: Column | str) -> Column:
    """Extract the part of a daily shard's name before ``_YYYYMMDD``."""
    return F.regexp_extract(table_id, DAILY_SHARD, 1)


def shard_date(table_id: Column | str) -> Column:
    """Parse a daily shard's date suffix; null unless it is a valid date from 1900 to 2999."""
    digits = F.regexp_extract(table_id, DAILY_SHARD, 2)
    return F.regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3").try_cast("date")


def is_wildcard(table_id: str = "table_id") -> Column:
    """Check whether a name ends in ``*``, and so matches every table with that prefix."""
    return F.col(table_id).endswith("*")


def wildcard_prefix(wildcard: str = "table_id") -> Column:
    """Return the prefix a table name must have to match a wildcard."""
    return F.left(wildcard, F.length(wildcard) - 1)


def type_label(type_col: str = "type") -> Column:
    """Map a catalog type code to its label, or null if the code is unknown."""
    labels = F.create_map(
        *(F.lit(value) for pair in TYPE_LABELS.items() for value in pair)
    )
    return labels[F.col(type_col)]


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
